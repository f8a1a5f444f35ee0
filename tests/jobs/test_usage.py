"""Tests for the usage, activation and churn reports, using small hand-checkable datasets."""

from lodgemart.reports import activation, churn, usage
from tests.support.compare import assert_rows
from tests.support.scans import counting_scans
from tests.support.sources import at, booking, chats, day, write_stream_file, records

JANUARY, FEBRUARY, MARCH = (day(f"2025-0{month}-01") for month in (1, 2, 3))


def make_daily_indicators(channels, *rows):
    """Build the daily_indicators source from (company, date, *channel counts) tuples."""
    columns = " ".join(f"count_{channel}" for channel in channels.split())
    parsed_rows = (
        (company, date and day(date), *counts) for company, date, *counts in rows
    )
    return {
        "daily_indicators": records(f"company_id grouped_date {columns}", *parsed_rows)
    }


def test_running_totals_include_same_date_rows_and_order_null_dates_last(run):
    daily = make_daily_indicators(
        "site whatsapp",
        *[("a", "2025-01-01", 2)] * 2,
        ("a", "2025-02-01", -1, 5),
        ("a", None, 10),
        (None, "2025-01-01", None, 0),
    )
    assert_rows(
        run(usage.channel_running_totals, **daily),
        [("a", JANUARY, 4, None, None)] * 2
        + [
            ("a", FEBRUARY, 3, 5, None),
            ("a", None, 13, 5, None),
            (None, JANUARY, None, 0, None),
        ],
    )


def test_active_days_use_net_daily_counts_and_earliest_peak(run):
    daily = make_daily_indicators(
        "site human",
        ("a", "2025-01-01", 3, 1),
        ("a", "2025-01-01", -4),
        ("a", "2025-01-09", 2),
        ("a", "2025-01-31", 2),
        ("a", "2025-02-01", 0),
        ("a", None, 9),
    )
    assert_rows(
        run(usage.channel_active_days, **daily),
        [
            ("a", JANUARY, "site", 2, 3, day("2025-01-09")),
            ("a", JANUARY, "human", 1, 1, JANUARY),
        ],
    )


def test_active_days_use_one_shuffle_with_bounded_task_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(usage.volumes, "_COUNTER_BYTES_PER_TASK", 1000, raising=False)

    def measure_max_task_size(start, stop):
        for file_index in range(start, stop):
            rows = (
                (f"{file_index}-{n // 5}", f"2025-01-0{n % 5 + 1}", 1)
                for n in range(1000)
            )
            write_stream_file(
                tmp_path,
                "daily_indicators",
                make_daily_indicators("site", *rows)["daily_indicators"],
            )
        with counting_scans(spark, tmp_path) as scans:
            monthly_rows = usage.channel_active_days(spark, str(tmp_path)).collect()
        assert [row.active_days for row in monthly_rows] == [5] * 200 * stop
        assert scans.shuffled == 1000 * stop
        return max(scans.received)

    baseline_size = measure_max_task_size(0, 2)
    scaled_size = measure_max_task_size(2, 8)
    assert scaled_size < 2 * baseline_size


def test_multi_channel_chats_are_counted_per_company(run):
    first, last = "2025-01-01", "2025-01-31 23:59"
    rows = [
        (1, "a", 3, first),
        (1, "a", 3, first),
        (1, "a", 4, first),
        (3, "a", 3, None),
    ]
    rows += [(2, "a", 3, last), (2, "b", 4, last), (2, "a", 99, last)]
    assert_rows(
        run(usage.chat_volume_by_channel, **chats(*rows)).drop("month"),
        [
            ("a", "chat_web", 2, 1, at(first), at(last)),
            ("a", "whatsapp", 1, 1, at(first), at(first)),
        ]
        + [("b", "whatsapp", 1, 0, at(last), at(last))],
    )


def test_peak_hour_window_is_end_exclusive_and_crosses_month_boundary(run):
    times = [
        "01-31 22:30",
        "01-31 23:30",
        "01-31 23:30",
        "02-01 00:29:59",
        "02-01 01:29:59",
    ]
    rows = [(chat_id, "a", None, f"2025-{time}") for chat_id, time in enumerate(times)]
    assert_rows(
        run(
            usage.peak_chat_load,
            **chats(*rows * 2, (8, "a", 3, None), (9, None, 3, "2025-01-01")),
        ),
        [
            ("a", JANUARY, 3, at("2025-01-31 23:30"), 3),
            ("a", FEBRUARY, 2, at("2025-02-01 00:29:59"), 1),
        ],
    )


def test_cohort_retention_includes_inactive_months(run):
    daily_rows = [
        ("a", "2025-03-31", 1),
        ("a", "2025-05-31", 1),
        ("b", "2025-02-01", -1),
    ]
    daily_rows += [("b", "2025-03-01", 1), ("b", "2025-06-01", 1), ("c", None, 1)]
    assert_rows(
        run(
            usage.usage_cohort_retention, **make_daily_indicators("tiktok", *daily_rows)
        ),
        [(MARCH, 0, 2, 2, 1.0), (MARCH, 1, 2, 0, 0.0), (MARCH, 2, 2, 1, 0.5)],
    )


def test_usage_drop_of_exactly_half_does_not_trigger_alert(run):
    daily_rows = [
        ("half", "2025-05-01", 12),
        ("half", "2025-05-02", 2),
        ("small", "2025-02-01", 6),
    ]
    daily_rows += [
        ("less", "2025-02-01", 13),
        ("less", "2025-05-31", 2),
        ("small", "2025-01-31", 9),
    ]
    daily_rows += [("silent", "2025-03-01", 7), ("unpaid", "2025-03-01", 7)]
    active_contracts = [
        (n, company_id, "true", "false")
        for n, company_id in enumerate("half less less small silent".split())
    ]
    contracts = records(
        "id company_id approved churn",
        *active_contracts,
        (9, "unpaid", "TRUE", "false"),
    )
    assert_rows(
        run(
            usage.usage_drop_alerts,
            contracts=contracts,
            **make_daily_indicators("site", *daily_rows),
        ),
        [("less", 2, 13, 6 / 13), ("silent", 0, 7, 0.0)],
    )


def test_channel_bundles_require_at_least_50_percent_confidence(run):
    daily_rows = [
        ("a", None, 1, 1),
        ("a", None, 1, 1),
        ("b", None, 1),
        ("c", None, 1, 0),
        ("d", None, 0, 1),
    ]
    daily = make_daily_indicators(
        "site email", *daily_rows, ("e", None, -1), (None, None, 1, 1)
    )
    assert_rows(
        run(usage.channel_bundles, **daily), [("email", "site", 1, 0.5, 0.5 / 0.75)]
    )


def test_onboarding_funnel_excludes_bookings_before_start_date(run):
    pixel = {"id_pixel_event": ""}
    reservations = [
        booking("a", "2025-01-09 23:59", None, **pixel),
        booking("a", "2025-01-10", None, user_id="agent", **pixel),
        booking("a", "2025-01-15", None, **pixel),
        booking("b", "2025-01-13", None),
        booking("c", "2025-06-01", None, **pixel),
    ]
    daily_rows = [
        ("a", "2024-12-01", 0),
        ("a", "2025-01-10", 1),
        ("b", "2025-01-10", 1),
        ("c", "2025-02-01", 1),
    ]
    assert_rows(
        run(
            activation.onboarding_funnel,
            reservations=reservations,
            **make_daily_indicators("site", *daily_rows),
        ),
        [(JANUARY, 2, 2, 1, 1.5, 5.0), (FEBRUARY, 1, 0, 0, None, None)],
    )


def test_activation_date_comparison_handles_nulls_and_either_order(run):
    daily = make_daily_indicators(
        "site voice",
        ("a", "2025-01-01", 7, 1),
        ("a", "2025-02-01", 0, 6),
        ("b", None, 7),
    )
    rows = [
        (1, "a", 3, "2025-02-01"),
        (2, "a", 3, None),
        (3, "b", 3, "2025-01-01"),
        (3, "b", 4, "2025-01-01"),
    ]
    assert_rows(
        run(activation.activation_dates_compared, **daily, **chats(*rows)),
        [("a", "site", JANUARY, FEBRUARY, -31), ("a", "voice", FEBRUARY, JANUARY, 31)]
        + [("b", "whatsapp", None, JANUARY, None)],
    )


def test_revenue_lift_compares_90_days_before_and_after_activation(run):
    boundaries = [
        "2024-11-30",
        "2024-12-01",
        "2025-02-28",
        "2025-03-01",
        "2025-05-29",
        "2025-05-30",
    ]
    reservations = [booking("a", date, str(2**n)) for n, date in enumerate(boundaries)]
    daily = make_daily_indicators(
        "whatsapp",
        ("a", "2025-03-01", 7),
        ("b", "2025-03-04", 7),
        ("c", "2025-03-01", 6),
    )
    assert_rows(
        run(activation.activation_revenue_lift, reservations=reservations, **daily),
        [
            ("a", MARCH, 2, 6.0, 2, 24.0, 4.0, True),
            ("b", day("2025-03-04"), 0, 0.0, 0, 0.0, None, False),
        ],
    )


def test_products_adopted_on_same_day_are_ordered_by_name(run):
    daily = make_daily_indicators(
        "voice", ("a", "2025-01-01", 1), ("b", "2025-01-01", 1), ("c", None, 1)
    )
    rows = [
        (1, "a", 4, "2025-01-01"),
        (2, "b", 4, "2025-01-04"),
        (3, "c", 4, "2025-01-01"),
    ]
    assert_rows(
        run(activation.product_adoption_paths, **daily, **chats(*rows)),
        [
            (None, "Voip", 2, None, 2 / 3),
            (None, "WhatsApp", 1, None, 1 / 3),
            ("Voip", "WhatsApp", 2, 1.5, 1.0),
        ],
    )


def test_pre_churn_window_boundaries_preserve_time_of_day(run):
    churned_at = at("2025-06-30 12:00")
    boundaries = [
        "01-01 11:59",
        "01-01 12:00",
        "04-01 11:59",
        "04-01 12:00",
        "06-30 11:59",
        "06-30 12:00",
    ]
    reservations = [
        booking(company_id, f"2025-{time}", str(2**n))
        for n, time in enumerate(boundaries)
        for company_id in ("a", None)
    ]
    contracts = records(
        "id company_id churned_at",
        (1, "a", churned_at),
        (2, "a", churned_at),
        (3, None, churned_at),
        (4, "a"),
    )
    assert_rows(
        run(
            churn.pre_churn_sales_per_contract,
            reservations=reservations,
            contracts=contracts,
        ),
        [(n, "a", churned_at, 2, 24.0, 2, 6.0) for n in (1, 2)]
        + [(3, None, churned_at, 0, 0.0, 0, 0.0)],
    )


def test_lead_up_weeks_count_back_from_day_before_first_churn(run):
    churned_contracts = [
        (1, "a", at("2025-04-02 23:00")),
        (2, "a", at("2025-05-01")),
        (3, "b", at("2025-01-01")),
    ]
    dates = [
        "2025-04-02",
        "2025-04-01",
        "2025-03-26",
        "2025-03-25",
        "2025-01-01",
        "2024-12-31",
    ]
    daily = make_daily_indicators(
        "email", *(("a", date, n) for date, n in zip(dates, [1, 2, 4, -8, 16, 32]))
    )
    curve_df = run(
        churn.churn_lead_up_curve,
        contracts=records("id company_id churned_at", *churned_contracts),
        **daily,
    )
    assert curve_df.count() == 117
    assert_rows(
        curve_df.filter("conversations != 0"),
        [(1, "email", 6, 1, 3.0), (2, "email", -8, 0, -4.0), (13, "email", 16, 1, 8.0)],
    )


def test_churn_by_channel_use_includes_only_customers_active_at_cutoff(run):
    churn_dates = {
        "a": "2025-03-01",
        "b": "2025-05-30",
        "c": None,
        "early": "2025-02-28",
        "idle": None,
    }
    contracts = [
        (n, company_id, date and at(date))
        for n, (company_id, date) in enumerate(churn_dates.items())
    ]
    daily_rows = [
        ("a", "2024-12-01", 1),
        ("b", "2025-02-28", 1),
        ("c", "2025-01-01", None),
    ]
    daily_rows += [
        ("early", "2025-01-01", 1),
        ("idle", "2025-03-01", 1),
        ("ghost", "2025-01-01", 1),
    ]
    result_df = run(
        churn.churn_by_channel_use,
        contracts=records("id company_id churned_at", *contracts),
        **make_daily_indicators("human", *daily_rows),
    )
    assert_rows(
        result_df.filter("channel IN ('human', 'site')"),
        [
            ("human", True, 2, 1, 0.5),
            ("human", False, 1, 0, 0.0),
            ("site", False, 3, 1, 1 / 3),
        ],
    )
