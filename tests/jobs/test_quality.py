"""Example-based tests for source data quality checks. All names and IDs are synthetic."""

from datetime import timedelta

from lodgemart import marts, plans, quality
from tests.support.compare import assert_rows
from tests.support.sources import at, booking, chats, day, records, write_source


def test_reconciliation_effects_explain_revenue_difference_between_marts(
    spark, messy_source
):
    joined_rows = (
        quality.revenue_reconciliation(spark, messy_source)
        .join(marts.reservations_last_3_months(spark, messy_source), "company_id")
        .join(marts.sales_by_company(spark, messy_source), "company_id", "left")
        .fillna(0)
        .collect()
    )
    for row in joined_rows:
        total_effect = row.span_effect + row.limit_effect + row.listing_effect
        assert abs(row.three_month_revenue - row.total_brl_90_days) < 0.006
        assert abs(row.three_month_revenue + total_effect - row.receita_90d) < 0.006
    for effect in ("span_effect", "limit_effect", "listing_effect"):
        assert any(row[effect] for row in joined_rows)


def test_revenue_overcount_handles_corrections_that_move_or_void_sales(spark, tmp_path):
    correction = {"created_at": at("2025-03-01")}
    reservations = [
        booking("a", "2025-01-31", "10"),
        booking("a", "2025-02-01", "12", **correction),
        booking("a", "2025-02-01", "12", **correction),
        booking("a", "2025-02-02", "5", reservation_id=2),
        booking("a", "2025-02-02", "N/A", reservation_id=2, **correction),
    ]
    assert_rows(
        quality.revenue_overcount(
            spark, write_source(tmp_path, reservations=reservations)
        ),
        [
            (day("2025-01-01"), 1, 10.0, 0, 0.0, 10.0),
            (day("2025-02-01"), 3, 29.0, 1, 12.0, 17.0),
        ],
    )


def test_daily_volumes_flag_missing_and_doubled_days_but_not_weekends(spark, tmp_path):
    days = [day("2025-01-06") + timedelta(days=offset) for offset in range(35)]
    volumes = {date: 1 if date.weekday() > 4 else 6 for date in days}
    volumes |= {day("2025-02-04"): 0, day("2025-02-06"): 13}
    rows = [
        {"grouped_date": date}
        for date, volume in volumes.items()
        for _ in range(volume)
    ]
    source = write_source(tmp_path, daily_indicators=rows)
    assert_rows(
        quality.source_daily_volumes(spark, source, days[0], days[-1]).filter(
            "state != 'normal'"
        ),
        [
            ("daily_indicators", day("2025-02-04"), 0, 6.0, "low"),
            ("daily_indicators", day("2025-02-06"), 13, 6.0, "high"),
        ],
    )


def test_company_id_repair_requires_unique_match(spark, tmp_path):
    source = write_source(
        tmp_path,
        companies=[{"company_id": name} for name in ("sol", "sol", "mar", "Mar")],
        reservations=[
            booking(name, None, None) for name in ("SOL ", "SOL ", "sol", "MAR", None)
        ],
    )
    assert_rows(
        quality.company_id_repairs(spark, source), [("reservations", "SOL ", "sol", 2)]
    )


def test_engine_repairs_map_rare_spellings_to_canonical_name(spark, tmp_path):
    engines = ["Stay Desk"] * 3 + ["stay  desk", "Stay Dsk", "Stay Deck Pro", "", None]
    reservations = [
        booking("a", None, None, booking_engine=engine) for engine in engines
    ]
    assert_rows(
        quality.engine_name_repairs(
            spark, write_source(tmp_path, reservations=reservations)
        ),
        [("stay  desk", "Stay Desk", 1), ("Stay Dsk", "Stay Desk", 1)],
    )


def test_engine_repairs_skip_equally_frequent_names_and_never_suggest_typos(run):
    counts = {
        "Hotel A": 50,
        "Hotel B": 50,
        "hotel b": 20,
        "staydesk": 90,
        "staydsk": 9,
        "staydk": 1,
    }
    rows = [
        booking("a", None, None, booking_engine=name)
        for name, n in counts.items()
        for _ in range(n)
    ]
    assert_rows(
        run(quality.engine_name_repairs, reservations=rows),
        [("staydsk", "staydesk", 9)],
    )


def test_json_inventory_counts_values_in_valid_documents_and_keeps_first_duplicate_key(
    run,
):
    # The last four documents are deliberately malformed.
    documents = [
        '{"a": [1, 2.5, {"\\u00e9": null}], "a": true, "b": "[1]"}',
        '{"a": false}',
        " 7 ",
        None,
    ]
    documents += ["", '{"a": 1} x', "[NaN]", "{'a': 1}"]
    companies = [{"company_id": "a", "json": document} for document in documents]
    expected = [("$", "object", 2, 2), ("$", "number", 1, 1), ("$", "malformed", 4, 4)]
    expected += [
        ("$.a", "array", 1, 1),
        ("$.a", "boolean", 1, 1),
        ("$.b", "string", 1, 1),
    ]
    expected += [
        ("$.a[]", "number", 2, 1),
        ("$.a[]", "object", 1, 1),
        ("$.a[].é", "null", 1, 1),
    ]
    assert_rows(
        run(quality.json_member_inventory, companies=companies),
        [("companies", "json", *row, row[-1] / 7) for row in expected],
    )


def test_name_matching_detects_typo_at_end_of_long_name(spark, tmp_path):
    name = "hotel " * 400
    names = [(1, f"{name}a"), (2, f"{name}b"), (3, f"{name}bb"), (4, f"{name}B")]
    source = write_source(tmp_path, contracts=records("id business_name", *names))
    assert_rows(
        quality.contract_name_matches(spark, source),
        [(f"{name}a", f"{name}b", 1, 2), (f"{name}b", f"{name}bb", 2, 1)],
    )


def test_price_outliers_ignore_duplicates_in_sample_size_and_output(spark, tmp_path):
    def make_rows(company, count):
        inliers = [
            booking(company, None, str(100 + n), reservation_id=n)
            for n in range(count - 1)
        ]
        return [*inliers, booking(company, None, "5000")] * 2

    source = write_source(
        tmp_path, reservations=make_rows("small", 19) + make_rows("large", 20)
    )
    result = quality.price_outliers(spark, source)
    assert_rows(result, [("large", 1, 5000.0, 104.0, 114.0, False)])


def test_link_audit_counts_unmatched_rows_and_join_fanout(run):
    result = run(
        quality.source_link_audit,
        companies=records("company_id", ("a",), ("a",), ("b",)),
        reservations=[booking(name, None, None) for name in ("a", "a", "b", "B", None)],
    )
    assert result.count() == 8
    assert_rows(
        result.filter("child_rows > 0"), [("reservations", "company_id", 5, 1, 1, 2, 5)]
    )


def test_pixel_outage_requires_prior_tracked_day_and_five_distinct_reservations(run):
    def make_untracked(date, *ids):
        return [
            booking("a", date, None, reservation_id=reservation_id)
            for reservation_id in ids
        ]

    tracked = [
        booking("a", f"2025-0{month}-01", None, id_pixel_event="")
        for month in (2, 3, 4)
    ]
    reservations = [
        *make_untracked("2025-01-01", 1, 2, 3, 4, 5),
        *make_untracked("2025-02-01", 6),
        *make_untracked("2025-02-02", 1, 2, 3),
        *make_untracked("2025-02-20", 3, 4, 5),
        *make_untracked("2025-03-02", 1, 2, 3, 4, 4),
        *make_untracked("2025-05-31", 1, 2, 3, 4, 5),
        *make_untracked("2025-06-01", 6),
    ]
    assert_rows(
        run(quality.pixel_outages, reservations=tracked + reservations),
        [
            ("a", day("2025-02-02"), day("2025-02-20"), 5, day("2025-03-01")),
            ("a", day("2025-05-31"), day("2025-05-31"), 5, None),
        ],
    )


def test_duplicate_suspects_match_any_version_within_ten_minutes_non_transitively(run):
    versions = [
        (1, "12:10", "5"),
        (2, "12:00", "5.0"),
        (2, "12:01", "5"),
        (3, "11:50", " 5"),
    ]
    versions += [
        (4, "12:20:01", "5"),
        (5, "12:05", "6"),
        (5, "12:05", "5"),
        (6, "12:00", "0"),
    ]
    versions += [(7, "12:00", "0")]
    rows = [
        booking("a", f"2025-01-01 {time}", price, reservation_id=n)
        for n, time, price in versions
    ]
    assert_rows(
        run(quality.duplicate_reservation_suspects, reservations=rows * 2),
        [("a", 2, 1, 1), ("a", 3, 2, 1), ("a", 5, 1, 2)],
    )


def test_missing_price_is_filled_using_exchange_rate_as_of_booking_date(run):
    prices = [
        ("01", "1", None),
        ("02", "1", "2"),
        ("02", "3", "10"),
        ("02", "5", "N/A"),
    ]
    prices += [
        ("03", "1", "0"),
        ("09", "-2", None),
        ("09", "-2", None),
        ("09", "x", None),
    ]
    rows = [
        booking("a", f"2025-01-{date}", brl, total_price=local)
        for date, local, brl in prices
    ]
    rate_date = day("2025-01-02")
    assert_rows(
        run(quality.missing_brl_price_fill, reservations=rows).drop(
            "reservation_id", "company_id"
        ),
        [(day("2025-01-01"), 1.0, None, None), (rate_date, 5.0, rate_date, 15.0)]
        + [(day("2025-01-09"), -2.0, rate_date, -6.0)] * 2,
    )


def test_human_service_counts_are_reconciled_against_distinct_chats(run):
    service_counts = [
        ("a", day("2025-01-31"), 3),
        ("a", day("2025-03-01"), None),
        (None, day("2025-01-01"), 1),
    ]
    result = run(
        quality.human_service_reconciliation,
        daily_indicators=records(
            "company_id grouped_date count_human", *service_counts
        ),
        **chats(
            (1, "a", 3, "2025-01-31"),
            (1, "a", 4, "2025-01-31"),
            (2, "a", 3, "2025-02-01"),
        ),
    )
    assert_rows(
        result, [("a", day("2025-01-01"), 3, 1, 2), ("a", day("2025-02-01"), 0, 1, -1)]
    )


def test_recording_delays_use_calendar_days_and_exclude_postdated_bookings(run):
    booked_at = ["2025-01-10 23:00"] * 18 + [
        "2025-01-09 23:59",
        "2025-01-01",
        "2025-01-11",
        None,
    ]
    rows = [booking("a", time, None, created_at=at("2025-01-10")) for time in booked_at]
    assert_rows(
        run(quality.recording_delays, reservations=rows),
        [(None, day("2025-01-01"), 21, 1, 2, 1, 9, 9)],
    )


def test_csv_round_trip_preserves_contract_values(run):
    rows = [
        (1, "007", at("2025-01-01 00:00:00.000001"), ' a,"b"\\\r\né ', "", "null", 1),
        (2, None, None, "NA", None, "", None),
    ]
    columns = "id company_id churned_at business_name company_name cnpj country_id"
    result = run(plans.csv_result_round_trip, contracts=records(columns, *rows))
    assert_rows(result, [(*rows[0], "NA"), (*rows[1], None)])
