"""Tests for the Flow reports, using datasets small enough to verify by hand."""

from lodgemart.reports import flow
from tests.support.compare import assert_rows
from tests.support.sources import at, day, records

ORGANIZATIONS = records(
    "id_organization id_partner configuration ids_external_partner",
    (1, 1, "", '["a", "a", "b"]'),
    (2, 1, "ignore-alerts", '["c"]'),
    (3, 1, None, '["c"]'),
)


def runs(*rows):
    """Build workflow run events from (organization id, timestamp, status) tuples."""
    event_rows = (
        ("schedule", org_id, ts and at(ts), status) for org_id, ts, status in rows
    )
    return records("kind id_organization created_at status", *event_rows)


def make_message_events(*timestamps):
    event_rows = (("app_event", 1, at(ts), 5) for ts in timestamps)
    return records("kind id_organization created_at id_app_event", *event_rows)


def test_time_to_first_run_counts_calendar_days_from_approval(run):
    approvals = [
        (1, None, at("2025-01-01 12:00")),
        (2, None, at("2025-01-01 12:01")),
        (3, 2, at("2025-01-01")),
    ]
    result_df = run(
        flow.flow_time_to_first_run,
        organizations=ORGANIZATIONS,
        contracts=records(
            "id flow_contract_id company_id",
            (1, 1, "a"),
            (2, 2, "b"),
            (3, 3, "c"),
            (4, 4, "a"),
        ),
        flow_contracts=records(
            "flow_contract_id pricing_plan_id approved_at", *approvals, (4, 2)
        ),
        flow_events=runs(
            (1, "2025-01-01 12:00", "finished"),
            (1, "2025-01-02", "failed"),
            (1, "2025-01-04 00:01", "finished"),
            (2, "2025-01-02", "finished"),
        ),
    )
    assert_rows(result_df, [(None, 2, 2, 0, 3), (2, 1, 0, None, None)])


def test_entitlement_audit_counts_only_runs_in_monitored_organizations(run):
    active_contracts = [
        (n, company_id, n, "true", "false", "true")
        for n, company_id in enumerate("aabc")
    ]
    boundary_times = [
        "2025-03-01 23:59",
        "2025-03-02",
        "2025-03-02",
        "2025-05-31 23:59",
        "2025-06-01",
    ]
    result_df = run(
        flow.flow_entitlement_audit,
        organizations=ORGANIZATIONS,
        contracts=records(
            "id company_id flow_contract_id approved churn has_flow", *active_contracts
        ),
        flow_contracts=records(
            "flow_contract_id churned", (0, "false"), (1,), (2, "FALSE"), (3,)
        ),
        flow_events=runs(
            *((org_id, ts, "finished") for ts in boundary_times for org_id in (1, 2, 3))
        ),
    )
    assert_rows(
        result_df, [("a", 2, 3, "in_use"), ("b", 0, 3, "unpaid"), ("c", 1, 0, "unused")]
    )


def test_monthly_health_previous_rate_uses_prior_calendar_month(run):
    statuses = [
        (1, "finished"),
        (1, "finished"),
        (1, "FINISHED"),
        (1, None),
        (3, "failed"),
        (5, "finished"),
    ]
    events = runs(
        *((1, f"2025-0{month}-28", status) for month, status in statuses),
        (1, None, "failed"),
    )
    expected = [
        (1, 4, 2, 0, 0.5, None),
        (2, 0, 0, 1, None, 0.5),
        (3, 1, 0, 0, 0.0, None),
        (5, 1, 1, 0, 1.0, None),
    ]
    assert_rows(
        run(
            flow.workflow_monthly_health,
            flow_events=events + make_message_events("2025-02-01"),
        ),
        [(1, day(f"2025-0{month}-01"), *metrics) for month, *metrics in expected],
    )


def test_churn_rate_excludes_subscriptions_ending_in_their_first_month(run):
    subscriptions = records(
        "flow_contract_id approved_at churned_at",
        (1, at("2025-02-28"), at("2025-05-01")),
        (2, at("2025-02-01"), at("2025-06-01")),
        (3, at("2025-03-31"), at("2025-01-01")),
        (4, at("2025-06-01")),
        (5, None, at("2025-03-01")),
    )
    expected = [
        (2, 0, 2, 0, 2, None),
        (3, 2, 1, 1, 2, 0.0),
        (4, 2, 0, 0, 2, 0.0),
        (5, 2, 0, 1, 1, 0.5),
    ]
    assert_rows(
        run(flow.flow_plan_movements, flow_contracts=subscriptions),
        [(None, day(f"2025-0{month}-01"), *metrics) for month, *metrics in expected],
    )


def test_credit_audit_includes_undated_wallets_and_excludes_closed_wallets(run):
    wallets = [
        (1, 2, "active"),
        (2, 2, "closed"),
        (2, 1, "active"),
        (3, 2, "active", at("2025-01-01")),
    ]
    result_df = run(
        flow.message_credit_audit,
        organizations=ORGANIZATIONS,
        flow_events=make_message_events("2025-03-01 23:59", "2025-03-02", "2025-03-02"),
        credit_accounts=records(
            "id_account external_ids", (1, '["a"]'), (2, '["b"]'), (3, '{"0": "c"}')
        ),
        wallets=records("id_account id_wallet_type status created_at", *wallets),
    )
    assert_rows(
        result_df,
        [("a", True, None, 2, "in_use"), ("b", False, None, 2, "unpaid")]
        + [("c", True, day("2025-01-01"), 0, "unused")],
    )
