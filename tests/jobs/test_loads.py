"""Tests for how rerunning the load jobs affects their target tables."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from lodgemart import loads
from lodgemart.defaults import RUN_DATE
from lodgemart.loads import change_feed, daily_sales, erasure
from lodgemart.loads.chat_activations import BACKFILL_PERIODS
from lodgemart.loads.daily_sales import LOAD_PERIODS
from lodgemart.loads.periods import Period
from lodgemart.sinks.table import Table
from tests.support.compare import assert_matches_statement, assert_rows
from tests.support.messy import generate_messy_tables
from tests.support.sources import (
    at,
    booking,
    chats,
    day,
    make_source_df,
    records,
    write_source,
)


def test_typed_load_quarantines_invalid_rows_and_is_idempotent(spark, tmp_path):
    reservations = [
        booking("a", "2025-01-31", " 7.5 "),
        booking("a", "2025-02-01", None),
        booking("A", None, "N/A"),
        booking("a", None, "N/A"),
        booking("a", "2025-01-31", "1", total_price=""),
    ]
    companies = [{"company_id": "a"}] * 2
    source = write_source(
        tmp_path / "source", reservations=reservations, companies=companies
    )
    for _ in range(2):
        loads.reservations_typed_load(spark, source, tmp_path)

    typed_table = Table(spark, tmp_path / "typed_reservations")
    assert_rows(typed_table.read().select("total_price_brl"), [(7.5,), (None,)])
    assert_rows(typed_table.read({"2025-01-01"}).select("total_price_brl"), [(7.5,)])
    assert_rows(
        Table(spark, tmp_path / "rejected_reservations")
        .read()
        .select("total_price_brl", "reason"),
        [("N/A", "unknown_company"), ("N/A", "no_date"), ("1", "bad_price")],
    )


def test_overlapping_batches_produce_same_current_reservations(
    spark, messy_source, tmp_path
):
    rows = generate_messy_tables(seed=1)["reservations"]
    for batch in (rows[1500:], rows[:900], rows[600:1800], rows[:900]):
        source = {"reservations": make_source_df(spark, "reservations", batch)}
        result_df = loads.current_reservations(spark, source, tmp_path)
    assert_matches_statement(result_df, loads.current_reservations, messy_source)


def test_correction_rewrites_only_affected_id_block(spark, tmp_path):
    def run_load(*rows):
        source = {"reservations": make_source_df(spark, "reservations", rows)}
        return loads.current_reservations(spark, source, tmp_path, id_block=10)

    run_load(booking("a", None, "1"), booking("a", None, "2", reservation_id=11))
    table = Table(spark, tmp_path / "current_reservations")
    unaffected_files = table.read({"1"}).inputFiles()
    corrected_df = run_load(booking("a", None, "0.5", created_at=at("2025-01-01")))
    assert_rows(
        corrected_df.select("reservation_id", "total_price_brl"),
        [(1, "0.5"), (11, "2")],
    )
    assert unaffected_files and table.read({"1"}).inputFiles() == unaffected_files


def test_chat_backfill_is_resumable_and_idempotent(spark, messy_source, tmp_path):
    for periods in (BACKFILL_PERIODS[:1], BACKFILL_PERIODS, BACKFILL_PERIODS):
        result_df = loads.chat_activation_merge(spark, messy_source, tmp_path, periods)
    assert_matches_statement(result_df, loads.chat_activation_merge, messy_source)


def test_chat_backfill_accepts_incremental_and_overlapping_periods(
    spark, messy_source, tmp_path
):
    for period in (*BACKFILL_PERIODS, Period.parse("2024-12-01..")):
        result_df = loads.chat_activation_merge(spark, messy_source, tmp_path, [period])
    assert_matches_statement(result_df, loads.chat_activation_merge, messy_source)


def test_late_chats_are_counted_once_regardless_of_age(spark, tmp_path):
    def run_load(*rows):
        channels = records("code_id kind name", (4, "channel", "whatsapp"))
        source = write_source(tmp_path / "source", code_lists=channels, **chats(*rows))
        return loads.chat_activation_merge(spark, source, tmp_path).drop(
            "company_id", "product"
        )

    initial = (1, None, 4, "2024-05-01")
    older = (2, None, 4, "2024-02-01")
    newer = (3, None, 4, "2026-01-01")
    assert_rows(run_load(initial), [(day("2024-05-01"), 1)])
    assert_rows(run_load(initial, older, newer), [(day("2024-02-01"), 3)])
    assert_rows(run_load(older), [(day("2024-02-01"), 3)])


def test_late_sales_are_counted_once_after_interrupted_load(
    spark, tmp_path, monkeypatch
):
    def run_load(*rows):
        source = {"reservations": make_source_df(spark, "reservations", rows)}
        return loads.daily_sales_late_refresh(spark, source, tmp_path).select(
            "sales", "revenue"
        )

    initial, older, newer = (
        booking("a", "2025-04-01", price, created_at=at(created_at))
        for price, created_at in [
            ("1", "2025-05-02"),
            ("10", "2025-04-01"),
            ("100", "2025-07-01"),
        ]
    )
    assert_rows(run_load(initial), [(1, 1.0)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily_sales, "merge", Mock(side_effect=InterruptedError))
        run_load(initial, older)
    assert_rows(run_load(initial, initial, older, newer), [(4, 112.0)])
    locations = Table(spark, tmp_path / "daily_sales").locations()
    assert_rows(run_load(initial, newer), [(4, 112.0)])
    assert Table(spark, tmp_path / "daily_sales").locations() == locations


def test_late_refresh_rejects_existing_totals_without_ledger(
    spark, empty_source, tmp_path
):
    Table(spark, tmp_path / "daily_sales").replace(spark.range(1))
    with pytest.raises(ValueError, match="no ledger"):
        loads.daily_sales_late_refresh(spark, empty_source, tmp_path)


def test_erasure_recovers_from_interruption_and_preserves_shared_records(
    spark, tmp_path, monkeypatch
):
    before_cutoff = at("2025-03-01 23:59")
    at_cutoff = at("2025-03-02")
    source = write_source(
        tmp_path / "source",
        contracts=records(
            "id company_id churned_at",
            *[
                (1, "gone", before_cutoff),
                (2, "back", before_cutoff),
                (3, "back"),
                (4, "new", at_cutoff),
                (5, None, before_cutoff),
            ],
        ),
        reservations=[
            booking(company_id, None, None)
            for company_id in ("gone", "Gone", "back", "new", None)
        ],
        **chats((1, "gone", 3, None), (2, "gone", 3, None), (2, None, 3, None)),
        credit_accounts=records(
            "id_account external_ids", (1, '{"0": "gone"}'), (2, '["new", "gone"]')
        ),
        wallets=records("id_account", (1,), (2,), (None,)),
        organizations=records(
            "id_organization ids_external_partner",
            (1, '["gone", null]'),
            (2, '["gone", 7]'),
            (3, "[]"),
        ),
        flow_events=records("id_organization kind", (1, "schedule"), (2, "schedule")),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            Table, "unused_locations", Mock(side_effect=[[], [], InterruptedError])
        )
        loads.departed_company_erasure(spark, source, tmp_path)

    initial_counts = {
        "reservations": 5,
        "attendances": 3,
        "credit_accounts": 2,
        "wallets": 3,
    }
    initial_counts |= {"organizations": 3, "flow_events": 2}
    expected = [(name, count, 1, count - 1) for name, count in initial_counts.items()]
    expected += [
        ("attendance_conversations", 3, 2, 1),
        ("companies", 0, 0, 0),
        ("daily_indicators", 0, 0, 0),
    ]
    tables = [Table(spark, tmp_path / name) for name in erasure.ERASURE_KEYS]
    locations = []
    for _ in range(2):
        assert_rows(loads.departed_company_erasure(spark, source, tmp_path), expected)
        locations.append([table.locations() for table in tables])
    assert locations[0] == locations[1] and not any(
        table.unused_locations() for table in tables
    )


def test_late_sale_rewrites_only_its_day_partition_once(spark, tmp_path):
    reservations = [
        booking("a", "2025-04-01", "1"),
        booking("a", "2025-04-02", "2", created_at=at("2025-04-30 23:59")),
        booking("b", "2025-04-02", "4"),
        booking("a", "2025-04-02", "8", created_at=at("2025-05-01")),
    ]
    source = {"reservations": make_source_df(spark, "reservations", reservations)}
    table = Table(spark, tmp_path / "daily_sales")
    loads.daily_sales_late_refresh(spark, source, tmp_path, LOAD_PERIODS[:1])
    unaffected_files = table.read({"2025-04-01"}).inputFiles()
    for _ in range(2):
        assert_rows(
            loads.daily_sales_late_refresh(spark, source, tmp_path),
            [
                (day("2025-04-01"), "a", 1, 1.0, 1),
                (day("2025-04-02"), "a", 2, 10.0, 2),
                (day("2025-04-02"), "b", 1, 4.0, 2),
            ],
        )
    assert (
        unaffected_files and table.read({"2025-04-01"}).inputFiles() == unaffected_files
    )


def test_snapshot_rerun_overwrites_only_that_snapshot(
    spark, messy_source, empty_source, tmp_path
):
    history_df = loads.sales_snapshot_backfill(spark, messy_source, tmp_path)
    march_end = day("2025-03-31")
    cleared_df = loads.sales_snapshot_backfill(
        spark, empty_source, tmp_path, march_end, march_end
    )
    assert_rows(
        cleared_df, history_df.filter(F.col("snapshot_date") != march_end).collect()
    )
    restored_df = loads.sales_snapshot_backfill(
        spark, messy_source, tmp_path, march_end, march_end
    )
    assert_rows(restored_df, history_df.collect())


def test_change_feed_recovers_from_interruption_and_persists_totals(
    spark, tmp_path, monkeypatch
):
    late_arrival = {"created_at": at("2025-05-25")}
    reservations = [
        booking("same", "2025-04-01", "1"),
        booking("gone", "2025-02-24", "2"),
        booking("new", "2025-04-01", "N/A", **late_arrival),
        booking(None, "2025-04-01", "4"),
        booking(None, "2025-04-01", "8", **late_arrival),
    ]
    source = {"reservations": make_source_df(spark, "reservations", reservations)}

    def raise_interrupted(*_args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(change_feed, "replace_keys", raise_interrupted)
        loads.mart_change_feed(spark, source, tmp_path)

    expected_changes = [
        ("gone", "delete", 1, None, 2.0, None),
        ("new", "insert", None, 1, None, None),
        (None, "update", 1, 2, 4.0, 12.0),
    ]
    assert_rows(
        loads.mart_change_feed(spark, source, tmp_path, RUN_DATE), expected_changes
    )
    assert_rows(loads.mart_change_feed(spark, source, tmp_path, RUN_DATE), [])
    feed_df = Table(spark, tmp_path / "reservation_total_changes").read()
    assert_rows(feed_df, [(*change, 0) for change in expected_changes])
    totals_df = Table(spark, tmp_path / "reservation_totals").read()
    assert_rows(totals_df, [("same", 1, 1.0), ("new", 1, None), (None, 2, 12.0)])
