"""Tests for the account reports, using synthetic datasets small enough to verify by hand."""

from lodgemart.reports import accounts, churn
from tests.support.compare import assert_rows
from tests.support.sources import at, booking, chats, day, records

LINKED_COMPANY_TABLES = {
    "companies": records("company_id", *zip("aabcdefg")),
    "organizations": records(
        "id_organization ids_external_partner",
        (1, '["a", "\\"b\\"", "b"]'),
        (2, '["c", "d"]'),
        (3, '["d", "e", "ghost"]'),
        (4, '["ghost", "f"]'),
        (5, '["f", "g"'),
    ),
    "contracts": records(
        "id company_id cnpj churned_at",
        (1, "b", "11.222.333/0001-44"),
        (2, "c", "11222333000144"),
        (3, "f", "123"),
        (4, "g", "123"),
        (5, "e", None, at("2025-01-01")),
        (6, "a", None, at("2025-01-01")),
        (7, "ghost", None, at("2025-01-01")),
    ),
}


def test_settings_flatten_extracts_top_level_scalars_verbatim(run):
    companies = records(
        "company_id json company_contracts",
        (
            "a",
            '{"disabled": "False", "code7PhoneNumber": 1.50}',
            '{"0": {"contractId": "x"}}',
        ),
        (
            "b",
            '{"disabled": {}, "whatsAppNumberGupshup": "{}"}',
            '[{"contractId": "07"}]',
        ),
        ("c", '{"disabled": true', "[]"),
        ("c", '{"x": {"disabled": true}}', None),
    )
    assert_rows(
        run(accounts.company_settings_flatten, companies=companies),
        [
            ("a", "False", False, None, "1.50", "x", None),
            ("b", None, True, "{}", None, "07", 7),
        ]
        + [("c", None, True, None, None, None, None)] * 2,
    )


def test_organization_links_have_one_row_per_array_element(run):
    organizations = records(
        "id_organization name_i18n ids_external_partner",
        (1, '{"pt-br": "", "en-us": "x"}', '[7, "\\"7\\"", null, [7], "007"]'),
        (2, None, '{"0": 7}'),
        (3, '{"pt-br": [], "text": "t"}', "[true]"),
    )
    companies = records("company_id", ("7",), ("7",))
    assert_rows(
        run(
            accounts.organization_company_links,
            organizations=organizations,
            companies=companies,
        ),
        [(1, 0, "7", "", True), (1, 1, "7", "", True), (1, 2, None, "", False)]
        + [
            (1, 3, None, "", False),
            (1, 4, "007", "", False),
            (3, 0, "true", "t", False),
        ],
    )


def test_contract_links_classify_each_referenced_contract_once(run):
    companies = records(
        "company_id company_contracts",
        ("a", '[{"contractId": 1}, {"contractId": 2}, {}, {"contractId": "x"}]'),
        ("a", '{"1": {"contractId": 1}, "0": {"contractId": 9}}'),
    )
    contracts = records("id company_id", (1, "a"), (2, None))
    assert_rows(
        run(accounts.company_contract_links, companies=companies, contracts=contracts),
        [("a", "1", "own", True), ("a", "2", "other", False)]
        + [("a", "x", "not_a_number", False), ("a", "9", "missing", True)],
    )


def test_company_overview_covers_91_days_without_join_fanout(run):
    boundary_dates = ["2025-03-01", "2025-03-02", "2025-05-31", "2025-06-01"]
    counts = [("a", day(date), 2**n, 100) for n, date in enumerate(boundary_dates)]
    result_df = run(
        accounts.company_overview,
        companies=records(
            "company_id json",
            ("a", '{"disabled": 1}'),
            ("a",),
            ("b", '{"disabled": 1}'),
        ),
        contracts=records(
            "id company_id churned_at", (1, "a", at("2024-01-01")), (2, "a")
        ),
        daily_indicators=records(
            "company_id grouped_date count_email count_human", *counts
        ),
        reservations=[booking("a", f"{date} 23:59", "1.5") for date in boundary_dates]
        * 2,
        **chats(*[(n, "a", None, date) for n, date in enumerate(boundary_dates)] * 2),
    )
    assert_rows(
        result_df,
        [
            ("a", True, 2, at("2024-01-01"), 6, 2, 4, 6.0),
            ("b", False, 0, None, 0, 0, 0, 0.0),
        ],
    )


def test_customer_groups_ignore_unknown_companies_malformed_lists_and_partial_tax_ids(
    run,
):
    expected = [(company_id, "a", 5) for company_id in "abcde"] + [
        ("f", "f", 1),
        ("g", "g", 1),
    ]
    assert_rows(run(accounts.customer_groups, **LINKED_COMPANY_TABLES), expected)


def test_churn_exposure_breaks_distance_ties_by_smallest_id(run):
    expected = [
        ("a", 0, "a"),
        ("b", 1, "a"),
        ("c", 2, "a"),
        ("d", 1, "e"),
        ("e", 0, "e"),
    ]
    assert_rows(run(churn.churn_exposure_hops, **LINKED_COMPANY_TABLES), expected)
