"""Verify that, with default settings, a single-row batch rewrites no files and scans few rows.

A batch as large as the table should shuffle each row only a few times.
"""

import pytest

from lodgemart import loads, streaming
from tests.support.scans import counting_scans
from tests.support.session import get_query_plan
from tests.support.sources import (
    at,
    booking,
    chats,
    day,
    write_stream_file,
    make_source_df,
    records,
)

STORED_ROWS = 30_000


def reservations(numbers, year):
    rows = [
        booking(str(n), f"{year}-01-01", str(year), reservation_id=n) for n in numbers
    ]
    return {"reservations": rows}


def sales_of_one_day(numbers, year):
    return {"reservations": [booking(str(n), "2025-01-01", str(year)) for n in numbers]}


def counters(numbers, year):
    rows = ((str(n), day("2025-01-01"), year) for n in numbers)
    return {"daily_indicators": records("company_id grouped_date count_site", *rows)}


def events(numbers, year):
    rows = ((n, "schedule", "finished", at(f"{year}-01-01")) for n in numbers)
    return {"flow_events": records("id_organization kind status created_at", *rows)}


def conversations(numbers, year):
    return chats(*((n, str(year), 3, "2025-01-01") for n in numbers))


def assert_reads_few_rows(spark, tmp_path, load):
    initial_df = load(range(STORED_ROWS), 2025)
    with counting_scans(spark, tmp_path) as scans:
        updated_df = load([STORED_ROWS // 2], 2026)
    assert updated_df.exceptAll(initial_df).count() == 1
    assert set(initial_df.inputFiles()) < set(updated_df.inputFiles())
    assert scans.below(tmp_path / "target") < STORED_ROWS / 5


@pytest.mark.parametrize(
    ("job", "tables"),
    [
        (streaming.stream_daily_sales, sales_of_one_day),
        (streaming.stream_reservation_dedup, reservations),
        (streaming.stream_latest_booking_engine, reservations),
        (streaming.stream_channel_activation, counters),
        (streaming.stream_flow_activation, events),
        (streaming.stream_chat_join, conversations),
    ],
)
def test_stream_single_row_batch_scans_few_rows(spark, tmp_path, job, tables):
    source_dir = tmp_path / "inbox"
    organizations = ((n, 1, f"[{n}]", "") for n in range(STORED_ROWS))
    columns = "id_organization id_partner ids_external_partner configuration"
    write_stream_file(source_dir, "organizations", records(columns, *organizations))
    write_stream_file(
        source_dir,
        "code_lists",
        records("code_id kind name", (3, "channel", "chat_web")),
    )

    def load(numbers, year):
        for table_name, rows in tables(numbers, year).items():
            write_stream_file(source_dir, table_name, rows)
        return job(spark, str(source_dir), str(tmp_path / "target"))

    assert_reads_few_rows(spark, tmp_path, load)


def test_current_reservations_single_row_batch_scans_few_rows(spark, tmp_path):
    def load(numbers, year):
        batch_df = make_source_df(
            spark, "reservations", reservations(numbers, year)["reservations"]
        )
        return loads.current_reservations(
            spark, {"reservations": batch_df}, tmp_path / "target"
        )

    assert_reads_few_rows(spark, tmp_path, load)


def test_replayed_batch_shuffles_each_side_once(spark, tmp_path, no_broadcast):
    rows = reservations(range(STORED_ROWS), 2025)["reservations"]
    write_stream_file(tmp_path / "inbox", "reservations", rows)
    initial_df = loads.current_reservations(
        spark, str(tmp_path / "inbox"), tmp_path / "target"
    )
    with counting_scans(spark, tmp_path) as scans:
        rerun_df = loads.current_reservations(
            spark, str(tmp_path / "inbox"), tmp_path / "target"
        )
    assert set(rerun_df.inputFiles()) == set(initial_df.inputFiles())
    assert scans.shuffled < 2.1 * STORED_ROWS


def test_large_batch_is_scanned_once_for_keys_and_once_for_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_BROADCAST_KEYS", 0)
    for year in (2025, 2026):
        source_dir = tmp_path / str(year)
        write_stream_file(
            source_dir,
            "reservations",
            reservations(range(STORED_ROWS), year)["reservations"],
        )
        with counting_scans(spark, tmp_path) as scans:
            current_df = loads.current_reservations(
                spark, str(source_dir), tmp_path / "target"
            )
    assert current_df.filter("total_price_brl = '2026'").count() == STORED_ROWS
    assert scans.below(source_dir) == 2 * STORED_ROWS


def test_daily_sales_are_aggregated_once_per_batch_and_read_without_sort(
    spark, tmp_path
):
    def load(year):
        rows = sales_of_one_day(range(STORED_ROWS), year)["reservations"]
        write_stream_file(tmp_path / "inbox", "reservations", rows)
        return streaming.stream_daily_sales(
            spark, str(tmp_path / "inbox"), tmp_path / "target"
        )

    load(2025)
    with counting_scans(spark, tmp_path) as scans:
        totals_df = load(2026)
    assert (
        totals_df.filter("reservations = 2 AND bot_revenue = 4051").count()
        == STORED_ROWS
    )
    assert scans.below(tmp_path / "target") == STORED_ROWS
    # One shuffle each for the input rows, batch totals, stored totals and output rows.
    assert scans.shuffled < 4.1 * STORED_ROWS
    assert "Sort" not in get_query_plan(totals_df)


def test_dedup_of_large_batch_scans_and_shuffles_stored_rows_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_BROADCAST_KEYS", 0)
    source_dir = tmp_path / "inbox"
    for year in (2025, 2026):
        write_stream_file(
            source_dir,
            "reservations",
            reservations(range(STORED_ROWS), year)["reservations"],
        )
        with counting_scans(spark, tmp_path) as scans:
            deduped_df = streaming.stream_reservation_dedup(
                spark, str(source_dir), tmp_path / "target"
            )
    assert deduped_df.count() == 2 * STORED_ROWS
    assert scans.below(tmp_path / "target") == STORED_ROWS
    assert scans.shuffled < 2.1 * STORED_ROWS


def test_dedup_shuffles_new_and_stored_rows_once(spark, tmp_path, no_broadcast):
    def load(year):
        rows = reservations(range(STORED_ROWS), year)["reservations"]
        write_stream_file(tmp_path / "inbox", "reservations", rows)
        return streaming.stream_reservation_dedup(
            spark, str(tmp_path / "inbox"), tmp_path / "to"
        )

    load(2025)
    with counting_scans(spark, tmp_path) as scans:
        deduped_df = load(2026)
    assert deduped_df.count() == 2 * STORED_ROWS
    assert scans.shuffled < 2.1 * STORED_ROWS
