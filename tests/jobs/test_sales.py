"""Test the sales and booking engine reports on small datasets that can be verified by hand."""

from lodgemart import marts
from lodgemart.reports import engines, sales
from tests.support.compare import assert_rows
from tests.support.sources import at, booking, chats, day, records

JANUARY = day("2025-01-01")
FEBRUARY = day("2025-02-01")


def make_engine_reservations(*rows):
    """Build reservations from (company, time, engine, reservation_id) tuples."""
    return [
        booking(
            company, time, "1", booking_engine=engine, reservation_id=reservation_id
        )
        for company, time, engine, reservation_id in rows
    ]


def test_leaderboard_breaks_ties_by_sales_count_then_company_id(run):
    reservations = [
        booking(name, "2025-05-01", "10.004") for name in ("a", "B", "ghost")
    ]
    reservations += [booking("c", "2026-01-01", "5")] * 2 + [
        booking("d", "2025-04-30 23:59", "99")
    ]
    companies = records("company_id", *zip("aaBcd"))
    assert_rows(
        run(sales.sales_leaderboard, companies=companies, reservations=reservations),
        [
            ("c", 1, 2, 10.0, 1 / 3),
            ("B", 2, 1, 10.0, 2 / 3),
            ("a", 3, 1, 10.0, 1.0),
            ("d", 4, 0, 0.0, 1.0),
        ],
    )


def test_cube_grouping_level_distinguishes_null_keys_from_subtotals(run):
    reservations = [
        booking("a", "2025-01-31", "1"),
        booking(None, None, "2"),
        booking("a", None, "1e5"),
    ]
    contracts = records("id company_id country_id", (2, "a", 1), (1, "a", 99))
    expected_by_level = {
        0: [("Norte", JANUARY, 1, 1.0, 1), (None, None, 1, 2.0, 0)],
        2: [("Norte", None, 1, 1.0, 1), (None, None, 1, 2.0, 0)],
        4: [(None, JANUARY, 1, 1.0, 1), (None, None, 1, 2.0, 0)],
        6: [(None, None, 2, 3.0, 1)],
    }
    assert_rows(
        run(sales.revenue_cube, reservations=reservations, contracts=contracts),
        [
            (level + grouping_bit, *row[:2], origin, *row[2:])
            for level, rows in expected_by_level.items()
            for row in rows
            for grouping_bit, origin in enumerate(["bot", None])
        ],
    )


def test_rolling_windows_include_start_date(run):
    prices = {
        "2025-01-01": "1",
        "2025-01-31": "2",
        "2025-04-01": "4",
        "2025-04-02": "8",
        None: "16",
    }
    reservations = [
        booking("a", *sale) for sale in [*prices.items(), ("2025-01-01", "1")]
    ]
    assert_rows(
        run(sales.rolling_revenue, reservations=reservations).drop("company_id"),
        [(JANUARY, 2, 2, 2.0, 2, 2.0), (day("2025-01-31"), 1, 3, 4.0, 3, 4.0)]
        + [
            (day("2025-04-01"), 1, 1, 4.0, 4, 8.0),
            (day("2025-04-02"), 1, 2, 12.0, 3, 14.0),
        ],
    )


def test_concentration_excludes_revenue_below_one_cent(run):
    prices = zip(
        ["a", "b", "c", "d", "e", "f", None], ["1", "1", "3", "5", "0.004", "-2", "9"]
    )
    reservations = [booking(name, "2025-01-31", price) for name, price in prices]
    assert_rows(
        run(
            sales.revenue_concentration,
            reservations=[*reservations, booking("a", "2025-02-01", "7")],
        ),
        [(JANUARY, 4, 10.0, 2.0, 0.5, 28 / 80), (FEBRUARY, 1, 7.0, 7.0, 1.0, 0.0)],
    )


def test_chat_attribution_window_is_exactly_one_day(run):
    times = [
        "2025-01-01",
        "2025-01-02",
        "2025-01-02 00:00:00.000001",
        "2024-12-31 23:59",
        None,
    ]
    simultaneous_chats = [
        (1, "a", 3),
        (2, "a", 4),
        (2, "a", 3),
        (3, "a", 99),
        (4, "b", 3),
    ]
    result = run(
        sales.chat_to_reservation_attribution,
        reservations=[booking("a", time, None) for time in times] * 2,
        **chats(*((*chat, "2025-01-01") for chat in simultaneous_chats)),
    )
    attributed = [
        (1, "a", at(time), 2, "chat_web", at("2025-01-01")) for time in times[:2]
    ]
    assert_rows(
        result,
        attributed
        + [(1, "a", time and at(time), None, None, None) for time in times[2:]],
    )


def test_benchmark_groups_null_countries_and_assigns_ties_same_percentile(run):
    daily = [
        (name, JANUARY, count) for name, count in zip("abcdef", [10, 20, 10, 8, 7, 6])
    ]
    result = run(
        sales.conversion_benchmark,
        daily_indicators=records("company_id grouped_date count_site", *daily),
        reservations=[booking(name, "2025-01-31", "1") for name in "abbcccdddddddd"],
        contracts=records(
            "id company_id country_id", (1, "a", 1), (2, "a"), (3, "e", 1)
        ),
    )
    assert_rows(
        result.drop("month"),
        [("a", None, 10, 1, 0.1, 4, 0.2, 0.0), ("b", None, 20, 2, 0.1, 4, 0.2, 0.0)]
        + [("c", None, 10, 3, 0.3, 4, 0.2, 0.5), ("d", None, 8, 8, 1.0, 4, 0.2, 0.75)]
        + [("e", 1, 7, 0, 0.0, 1, 0.0, 0.0)],
    )


def test_latest_reservation_breaks_ties_by_id_then_engine(run):
    reservations = make_engine_reservations(
        ("a", "2025-01-01", "z", 1),
        ("a", "2025-01-01", None, 2),
        ("a", "2025-01-01", "", 2),
        ("a", None, "z", 9),
        (None, None, None, 3),
    )
    reservations += [booking("a", "2026-01-01", price) for price in ("100000", "N/A")]
    assert_rows(
        run(engines.latest_reservation_per_company, reservations=reservations * 2),
        [("a", 2, at("2025-01-01"), "", 1.0), (None, 3, None, None, 1.0)],
    )


def test_engine_history_spans_inactive_days_and_ignores_duplicates(run):
    reservations = make_engine_reservations(
        ("a", "2025-01-01", "X", 1),
        *[("a", "2025-01-01", "Y", 2)] * 2,
        ("a", "2025-01-20", "X", 3),
        ("a", "2025-01-25", None, 4),
        ("a", "2025-02-01", "", 5),
        ("a", "2025-03-01", "X", 6),
    )
    march = day("2025-03-01")
    assert_rows(
        run(engines.booking_engine_history, reservations=reservations),
        [
            ("a", JANUARY, FEBRUARY, "X", 2),
            ("a", FEBRUARY, march, "", 1),
            ("a", march, None, "X", 1),
        ],
    )


def test_engine_switches_skip_inactive_months(run):
    engine_usage = [("a", 1, "X"), ("a", 3, "Y"), ("a", 4, "X"), ("a", 5, "Y")]
    engine_usage += [
        ("b", 1, "X"),
        ("b", 1, "Y"),
        ("b", 2, "Z"),
        (None, 1, "X"),
        (None, 2, "Y"),
    ]
    reservations = make_engine_reservations(
        *(
            (name, f"2025-0{month}-15", engine, 1)
            for name, month, engine in engine_usage
        )
    )
    assert_rows(
        run(engines.booking_engine_switches, reservations=reservations),
        [("X", "Y", 2, 1, day("2025-05-01"), 2 / 3), ("X", "Z", 1, 1, FEBRUARY, 1 / 3)]
        + [("Y", "X", 1, 1, day("2025-04-01"), 1.0)],
    )


def test_engine_companies_include_only_known_main_accounts_with_tracked_reservations(
    run,
):
    time = at("2025-01-01")
    tracked = {"id_pixel_event": "", "total_price": "2.5", "created_at": time}
    reservations = [
        booking(name, None, None, **tracked) for name in ("a", "a", "a.b", "ghost")
    ]
    result = run(
        marts.booking_engine_companies,
        reservations=[*reservations, booking("a", None, "1", total_price="1")],
        companies=records(
            "company_id json", ("a", '{"disabled": true}'), ("a",), ("a.b",)
        ),
    )
    assert_rows(result, [("a", None, time, time, 2, 5.0, 2, True)])
