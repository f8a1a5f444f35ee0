import pytest
from pyspark import TaskContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lodgemart.sinks.layouts import (
    partition_by_hash,
    partition_by_month,
    partition_by_value,
)
from lodgemart.sinks.publish import publish
from lodgemart.sinks.table import Table, WriteConflictError, replace_together
from tests.support.compare import assert_rows
from tests.support.session import with_failing_row
from tests.support.sources import day

JANUARY = day("2025-01-15")
FEBRUARY = day("2025-02-15")


def make_dated_df(spark, *rows):
    return spark.createDataFrame(list(rows), "day date, amount long")


def test_uncommitted_table_cannot_be_read(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.stage(make_dated_df(spark, (JANUARY, 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_overwrites_all_rows_and_preserves_reader_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.replace(make_dated_df(spark, (JANUARY, 1)))
    snapshot_df = table.read()
    old_locations = table.locations()
    table.replace(snapshot_df.selectExpr("amount + 1 AS other"))
    assert_rows(table.read(), [(2,)])
    assert_rows(snapshot_df, [(JANUARY, 1)])
    assert table.unused_locations() == old_locations


def test_failed_write_preserves_existing_rows_and_leaves_no_orphan_files(
    spark, tmp_path
):
    table = Table(spark, tmp_path)
    table.replace(make_dated_df(spark, (JANUARY, 1)))
    with pytest.raises(SparkRuntimeException, match="planted failure"):
        table.replace(with_failing_row(make_dated_df(spark, (FEBRUARY, 2))).coalesce(1))
    assert_rows(table.read(), [(JANUARY, 1)])
    assert table.unused_locations() == []


def test_replace_together_commits_nothing_if_one_write_fails(spark, tmp_path):
    first_table = Table(spark, tmp_path / "first")
    second_table = Table(spark, tmp_path / "second")
    df = make_dated_df(spark, (JANUARY, 1))
    with pytest.raises(SparkRuntimeException, match="planted failure"):
        replace_together({first_table: df, second_table: with_failing_row(df)})
    assert not first_table.exists() and not second_table.exists()
    assert first_table.unused_locations() == []


@pytest.mark.parametrize(
    "layout",
    [
        None,
        partition_by_value("day"),
        partition_by_month("day"),
        partition_by_hash("amount", 4),
    ],
)
def test_schema_and_rows_round_trip_under_any_partition_layout(spark, tmp_path, layout):
    for df in (make_dated_df(spark), make_dated_df(spark, (JANUARY, 1), (None, None))):
        Table(spark, tmp_path, layout).replace(df)
        stored_df = Table(spark, tmp_path).read()
        assert stored_df.dtypes == df.dtypes
        assert_rows(stored_df, df.collect())


def test_replace_partitions_overwrites_or_clears_only_given_partitions(spark, tmp_path):
    table = Table(spark, tmp_path, partition_by_month("day"))
    table.replace(make_dated_df(spark, (JANUARY, 1), (FEBRUARY, 2), (None, 3)))
    target_partitions = table.partitions_of(
        make_dated_df(spark, (FEBRUARY, 0), (None, 0))
    )
    table.replace_partitions(make_dated_df(spark, (FEBRUARY, 20)), target_partitions)
    assert_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 20)])


def test_append_rejects_schema_or_partition_layout_mismatch(spark, tmp_path):
    df = make_dated_df(spark, (JANUARY, 1))
    table = Table(spark, tmp_path, partition_by_hash("amount", 4))
    table.replace(df)
    with pytest.raises(ValueError, match="replace it whole"):
        table.append(df.withColumnRenamed("day", "date"))
    with pytest.raises(ValueError, match="replace it whole"):
        Table(spark, tmp_path, partition_by_hash("amount", 8)).append(df)
    assert_rows(table.read(), [(JANUARY, 1)])


def test_has_batch_rejects_gap_in_batch_ids(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(make_dated_df(spark, (JANUARY, 1)), batch=0)
    assert table.has_batch(0) and not table.has_batch(1)
    with pytest.raises(ValueError, match="needs batch 1"):
        table.has_batch(2)


def test_table_reflects_commits_from_other_writers(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(make_dated_df(spark, (JANUARY, 1)), batch="first")
    for batch_name in ("second", "third"):
        Table(spark, tmp_path).append(
            make_dated_df(spark, (FEBRUARY, 2)), batch=batch_name
        )
    assert table.batch_names() == ["first", "second", "third"]
    assert table.has_batch("second") and not table.has_batch("fourth")
    assert table.read().count() == 3


def test_commit_after_concurrent_write_raises_conflict(spark, tmp_path):
    table = Table(spark, tmp_path)
    staged_write = table.stage(make_dated_df(spark, (JANUARY, 1)))
    Table(spark, tmp_path).replace(make_dated_df(spark, (FEBRUARY, 2)))
    with pytest.raises(WriteConflictError):
        table.commit(staged_write)
    assert_rows(table.read(), [(FEBRUARY, 2)])
    assert table.unused_locations() == []


def test_publish_rounds_double_columns_and_returns_row_count(spark, tmp_path):
    schema = "`a.b` double, `c``d` double, text string, single float"
    df = spark.createDataFrame([(0.125, None, "0.125", 0.125)] * 2, schema)
    table = Table(spark, tmp_path)
    assert publish(df, table) == 2
    assert_rows(table.read(), [(0.12, None, "0.125", 0.125)] * 2)
    assert publish(df.limit(0), table) == 0
    assert table.read().dtypes == df.dtypes


def test_task_retries_do_not_duplicate_rows_or_inflate_row_count(spark, tmp_path):
    @F.udf("long")
    def fail_on_first_attempt(row_id):
        if row_id % 1000 == 999 and TaskContext.get().attemptNumber() == 0:
            raise OSError("planted loss of a task")
        return row_id

    df = spark.range(4000, numPartitions=4).select(
        fail_on_first_attempt("id").alias("id")
    )
    table = Table(spark, tmp_path)
    assert publish(df, table) == 4000
    assert_rows(table.read(), [(row_id,) for row_id in range(4000)])
