"""Helpers to union, aggregate, deduplicate and replicate rows."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.numbers import ceil_div
from lodgemart.operators.joins import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build a date spine with one row per ``day``, bounds inclusive, to fill in inactive days."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    return offsets.select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("day")
    )


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    With a plain ``withColumn``, the optimizer inlines the expression into every filter that uses
    it. A generator prevents this while still allowing predicate pushdown on other columns.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all remaining columns."""
    return df.groupBy(*keys).agg(
        *(F.sum(c).alias(c) for c in df.columns if c not in keys)
    )


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the key and ``order`` columns of the highest-sorting row per key; nulls sort lowest.

    Every returned column is part of the ordering, so the result is deterministic. Each task
    shuffles only one row per key.
    """
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order)).alias("_top"))
        .select(*keys, "_top.*")
    )


def repeat_rows(df: DataFrame, count_col: str, chunk: int = 100_000) -> DataFrame:
    """Replicate each row by the positive count in ``count_col``, then drop that column.

    Large counts are split into chunks that are expanded by different tasks.
    """
    num_copies = F.col(count_col)
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(1), ceil_div(num_copies, chunk)))
    )
    copies_in_chunk = F.least(
        num_copies - (F.col("_chunk") - 1) * chunk, F.lit(chunk)
    ).cast("int")
    return (
        chunks.repartition(get_shuffle_partitions(df.sparkSession), *chunks.columns)
        .withColumn("_copy", F.explode(F.array_repeat(F.lit(True), copies_in_chunk)))
        .drop(count_col, "_chunk", "_copy")
    )
