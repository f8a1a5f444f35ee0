"""Edge case tests for report business rules."""

from lodgemart.reports import churn, engines, flow, sales, usage
from tests.support.compare import assert_rows
from tests.support.sources import at, booking, day, records, write_source


def test_failure_streak_ends_only_on_finished_run(spark, tmp_path):
    states = "failed waiting failed finished failed finished failed failed".split()
    events = [
        (1, "schedule", at(f"2025-01-0{n}"), state) for n, state in enumerate(states, 1)
    ]
    source = write_source(
        tmp_path, flow_events=records("id_organization kind created_at status", *events)
    )
    assert_rows(
        flow.workflow_failure_streaks(spark, source, min_failures=2),
        [
            (1, at("2025-01-01"), at("2025-01-03"), 2, at("2025-01-04")),
            (1, at("2025-01-07"), at("2025-01-08"), 2, None),
        ],
    )


def test_usage_after_churn_splits_at_notice_end_and_requires_all_contracts_ended(
    spark, tmp_path
):
    churned_at = at("2025-01-01 12:00")
    contracts = [
        (1, "gone", churned_at),
        (2, "renewed", churned_at),
        (3, "renewed", None),
    ]
    daily = [
        (company, day(date), 5)
        for company in ("gone", "renewed")
        for date in ("2025-01-01", "2025-01-31", "2025-02-01")
    ]
    source = write_source(
        tmp_path,
        contracts=records("id company_id churned_at", *contracts),
        daily_indicators=records("company_id grouped_date count_site", *daily),
    )
    assert_rows(
        churn.usage_after_churn(spark, source),
        [("gone", day("2025-01-01"), 2, 10, 5, day("2025-02-01"))],
    )


def test_revenue_movements_mark_first_inactive_month_lost_and_next_sale_returning(
    spark, tmp_path
):
    prices = {"2025-01-10": "10", "2025-02-10": "10", "2025-05-10": "4"}
    source = write_source(
        tmp_path, reservations=[booking("a", *sale) for sale in prices.items()]
    )
    assert_rows(
        sales.revenue_movements(spark, source),
        [
            (day("2025-01-01"), "new", 1, 0.0, 10.0),
            (day("2025-02-01"), "flat", 1, 10.0, 10.0),
            (day("2025-03-01"), "lost", 1, 10.0, 0.0),
            (day("2025-05-01"), "returning", 1, 0.0, 4.0),
        ],
    )


def test_survival_censors_active_subscriptions_at_current_age(spark, tmp_path):
    contracts = [
        (1, 7, at("2025-01-01"), at("2025-01-11")),
        (2, 7, at("2025-01-01"), at("2025-01-31")),
        (3, 7, at("2025-01-01"), None),
        (4, 7, at("2025-05-11"), None),
    ]
    columns = "flow_contract_id pricing_plan_id approved_at churned_at"
    source = write_source(tmp_path, flow_contracts=records(columns, *contracts))
    assert_rows(
        flow.flow_contract_survival(spark, source),
        [(7, 10, 4, 1, 0.75), (7, 30, 2, 1, 0.375)],
    )


def test_inactivity_gap_requires_thirty_inactive_days(spark, tmp_path):
    daily = [("a", day(date), 1) for date in ("2025-03-01", "2025-03-31", "2025-05-01")]
    source = write_source(
        tmp_path,
        daily_indicators=records("company_id grouped_date count_email", *daily),
    )
    assert_rows(
        usage.inactivity_gaps(spark, source),
        [
            ("a", day("2025-04-01"), day("2025-04-30"), 30, True),
            ("a", day("2025-05-02"), day("2025-05-31"), 30, False),
        ],
    )


def test_projected_engine_share_halves_monthly_at_fifty_percent_switch_rate(
    spark, tmp_path
):
    engine_usage = [
        ("a", "01", "Old"),
        ("a", "02", "Old"),
        ("b", "01", "Old"),
        ("b", "02", "New"),
    ]
    reservations = [
        booking(company, f"2025-{month}-15", None, booking_engine=engine)
        for company, month, engine in engine_usage
    ]
    source = write_source(tmp_path, reservations=reservations)
    old_shares = [0.5, 0.25, 0.125]
    assert_rows(
        engines.engine_share_projection(spark, source, months=2),
        [("Old", horizon, share) for horizon, share in enumerate(old_shares)]
        + [("New", horizon, 1 - share) for horizon, share in enumerate(old_shares)],
    )
