from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lodgemart.operators.rows import sum_by_key
from lodgemart.sinks.layouts import partition_by_id_block
from lodgemart.sinks.merge import append_new, compact, merge, replace_keys, upsert
from lodgemart.sinks.table import REMOVED, Table, WriteConflictError
from tests.support.compare import assert_rows
from tests.support.scans import counting_scans


def make_amounts_df(spark, *rows):
    return spark.createDataFrame(list(rows), "id long, amount long")


def added(rows):
    return sum_by_key(rows, "id")


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, tmp_path, partition_by_id_block("id", block=10))
    seeded_table.replace(
        make_amounts_df(spark, (1, 100), (2, None), (11, 300), (None, 400)), batch=0
    )
    return seeded_table


def test_merge_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read({"1"}).inputFiles()
    merge(
        table,
        make_amounts_df(spark, (1, 5), (3, 7), (None, 1), (-1, 9)),
        added,
        batch=1,
    )
    assert_rows(
        table.read(), [(1, 105), (2, None), (3, 7), (11, 300), (None, 401), (-1, 9)]
    )
    assert unaffected_files and table.read({"1"}).inputFiles() == unaffected_files


def test_merge_skips_replayed_batches(spark, table):
    for batch_id in (1, 1, 0):
        merge(table, make_amounts_df(spark, (1, 5)), added, batch_id)
    assert_rows(table.read().filter("id = 1"), [(1, 105)])


def test_replace_keys_updates_inserts_and_deletes(spark, table):
    stale_keys_df = make_amounts_df(spark, (1, 0), (3, 0), (11, 0), (None, 0))
    replace_keys(table, ["id"], stale_keys_df, make_amounts_df(spark, (1, 1), (3, 3)))
    assert_rows(table.read(), [(1, 1), (2, None), (3, 3)])


def test_append_new_skips_exact_duplicates(spark, table):
    append_new(
        table,
        "id",
        make_amounts_df(spark, (1, 100), (1, 101), (1, 101), (2, None), (25, 1)),
    )
    assert_rows(
        table.read(), [(1, 100), (1, 101), (2, None), (11, 300), (25, 1), (None, 400)]
    )


def test_compaction_preserves_rows_and_batch_id(spark, table):
    for batch_id in (1, 2):
        table.append(make_amounts_df(spark, (5, batch_id)), batch_id)
    rows_before = table.read().collect()
    compact(table, max_folders=2)
    assert_rows(table.read(), rows_before)
    assert len(table.locations()) == 3 and table.next_batch() == 3


@pytest.mark.parametrize(
    ("write", "expected"),
    [
        (lambda table, rows: merge(table, rows, added, 1), [(1, 11)]),
        (lambda table, rows: merge(table, rows, added), [(1, 11)]),
        (lambda table, rows: replace_keys(table, ["id"], rows, rows, 1), [(1, 10)]),
        (lambda table, rows: append_new(table, "id", rows), [(1, 1), (1, 10)]),
    ],
)
def test_concurrent_commit_after_initial_check_raises_conflict(
    spark, tmp_path, write, expected
):
    table, concurrent_table = (
        Table(spark, tmp_path, partition_by_id_block("id")) for _ in range(2)
    )
    table.replace(make_amounts_df(spark, (1, 1)), batch=0)

    def inject_concurrent_write(rows):
        write(concurrent_table, rows)
        return concurrent_table.partitions_of(rows)

    table.partitions_of = inject_concurrent_write
    with pytest.raises(WriteConflictError):
        write(table, make_amounts_df(spark, (1, 10)))
    assert_rows(table.read(), expected)


def test_compaction_preserves_updates_and_deletes_without_rewriting_large_load(
    spark, tmp_path
):
    table = Table(spark, tmp_path, partition_by_id_block("id"), keys=["id"])
    upsert(table, spark.range(20_000).withColumn("amount", F.col("id")), added)
    (large_load_location,) = table.locations()
    for _ in range(2):
        upsert(table, make_amounts_df(spark, (1, -5)), added)
    table.revise(make_amounts_df(spark, (2, None)).withColumn(REMOVED, F.lit(True)))
    for _ in range(2):
        assert_rows(
            Table(spark, tmp_path).read().filter("id < 4"), [(0, 0), (1, -9), (3, 3)]
        )
        compact(table, max_folders=2)
    assert len(table.locations()) == 2 and large_load_location in table.locations()


def test_partitions_without_revisions_are_scanned_separately(spark, tmp_path):
    table = Table(
        spark, tmp_path / "table", partition_by_id_block("id", block=100), keys=["id"]
    )
    upsert(table, spark.range(500).withColumn("amount", F.col("id")), added)
    upsert(table, make_amounts_df(spark, (499, 1)), added)
    with counting_scans(spark, tmp_path) as scan_metrics:
        rows = table.read().collect()
    assert sorted(rows) == [*zip(range(499), range(499)), (499, 500)]
    assert sorted(scan_metrics.values()) == [101, 400]


def test_expire_deletes_only_own_superseded_files_after_grace_period(spark, table):
    other_run_dir = Path(table.path, "data", "load=of-another-run")
    other_run_dir.mkdir()
    locations_before = set(table.locations())
    merge(table, make_amounts_df(spark, (1, 5)), added)
    (superseded_dir,) = map(Path, locations_before - set(table.locations()))
    table.expire(timedelta(hours=1))
    assert superseded_dir.exists()
    table.expire(timedelta(0))
    assert not superseded_dir.exists() and other_run_dir.exists()
    assert_rows(table.read(), [(1, 105), (2, None), (11, 300), (None, 400)])


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_upsert_writes_only_changed_rows(spark, tmp_path, monkeypatch, broadcast_keys):
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_BROADCAST_KEYS", broadcast_keys)
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_KEYS_IN_RANGES", 0)
    table = Table(spark, tmp_path, partition_by_id_block("id"), keys=["id"])
    upsert(
        table,
        make_amounts_df(spark, (1, 1), (2, None), (3, 3), (4, 4), (None, 5)),
        added,
    )
    table.revise(make_amounts_df(spark, (4, 4)).withColumn(REMOVED, F.lit(True)))
    locations_before = set(table.locations())
    upsert(
        table,
        make_amounts_df(spark, (1, 1), (1, 1), (3, 0), (4, 4), (6, None), (None, 1)),
        added,
    )
    assert_rows(table.read(), [(1, 3), (2, None), (3, 3), (4, 4), (6, None), (None, 6)])
    written_df = spark.read.parquet(*set(table.locations()) - locations_before)
    assert_rows(written_df.select("id"), [(1,), (4,), (6,), (None,)])


@pytest.mark.parametrize("layout", [partition_by_id_block("id", block=10), None])
def test_upsert_handles_empty_batches_and_null_or_duplicate_keys(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_KEYS_IN_RANGES", -1)
    table = Table(spark, tmp_path, layout, keys=["id"])
    df = make_amounts_df(spark, (-20, 1), (0, 2), (0, 2), (30, None), (None, 5))
    for condition in ("true", "false", "id > 99", "id IS NULL", "id = 0", "true"):
        upsert(table, df.filter(condition), added)
    assert_rows(table.read(), [(-20, 2), (0, 12), (30, None), (None, 15)])


def test_append_new_avoids_shuffle_skew_from_incoming_hot_key(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_ROWS_PER_WRITER", 1000)
    skewed_df = spark.range(20_000, numPartitions=4).selectExpr(
        "1L AS id", "100 + id % 2 AS amount"
    )
    with counting_scans(spark, tmp_path) as scan_metrics:
        append_new(table, "id", skewed_df)
    assert_rows(table.read(), [(1, 100), (1, 101), (2, None), (11, 300), (None, 400)])
    assert max(scan_metrics.received) < 1000


@pytest.mark.parametrize("layout", [partition_by_id_block("id", block=10), None])
def test_append_new_deduplicates_large_batches_and_keeps_null_and_repeated_keys(
    spark, tmp_path, monkeypatch, layout
):
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_KEYS_IN_RANGES", -1)
    monkeypatch.setattr("lodgemart.sinks.merge._ROWS_PER_TASK", 4)
    table = Table(spark, tmp_path, layout)
    distinct_rows = [
        (key, amount) for key in (None, -20, 0, 1, 30) for amount in (None, 0, 1)
    ]
    df = make_amounts_df(spark, *distinct_rows, *distinct_rows)
    for condition in ("amount = 1", "id > 99", "id IS NULL", "true", "true"):
        append_new(table, "id", df.filter(condition))
    assert_rows(table.read(), distinct_rows)


def test_append_new_avoids_shuffle_skew_from_stored_hot_key(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, tmp_path / "table", partition_by_id_block("id"))
    table.append(spark.range(20_000).selectExpr("1L AS id", "id AS amount"))
    monkeypatch.setattr("lodgemart.sinks.merge._MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(
        "lodgemart.sinks.merge._STORED_BYTES_PER_TASK", table.sizes()["0"] // 10
    )
    with counting_scans(spark, tmp_path) as scan_metrics:
        append_new(table, "id", make_amounts_df(spark, (1, 5), (1, -5), (2, 5)))
    assert table.read().count() == 20_002
    assert max(scan_metrics.received) < 2500
