"""Approximate distinct counts over trailing windows using daily HyperLogLog sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import distinct_sketch
from lodgemart.operators.rows import union_all


def trailing_distinct_counts(
    df: DataFrame,
    calendar: DataFrame,
    key: str,
    date_col: str,
    value_col: str,
    lookback_days: Mapping[str, int],
) -> DataFrame:
    """Estimate distinct counts per key and day over trailing windows that include that day.

    ``lookback_days`` maps output names to the number of preceding days in each window.
    ``calendar`` must contain every key for every day of a contiguous date range. Results are
    valid only for days whose windows fall entirely within that range.

    Days are bucketed into blocks of the lookback length, so each window is a suffix of one block
    plus a prefix of the next. This takes only a few sketch unions per day for any window length.
    """
    daily_sketches = (
        union_all([df.select(key, date_col, value_col), calendar.select(key, date_col)])
        .groupBy(key, date_col)
        .agg(distinct_sketch(value_col).alias("sketch"))
        .withColumn("span", F.explode(F.lit(list(lookback_days.values()))))
        .withColumn("block", F.floor(F.unix_date(date_col) / F.col("span")))
    )
    block_window = Window.partitionBy(key, "span", "block")
    cumulative_sketches = daily_sketches.withColumns(
        {
            "head": F.hll_union_agg("sketch").over(block_window.orderBy(date_col)),
            "tail": F.hll_union_agg("sketch").over(
                block_window.orderBy(F.desc(date_col))
            ),
        }
    )
    window_parts = F.array(
        F.struct(F.col(date_col), F.col("head").alias("part")),
        F.struct(
            F.date_add(date_col, "span").alias(date_col), F.col("tail").alias("part")
        ),
    )
    return (
        cumulative_sketches.select(key, "span", F.inline(window_parts))
        .groupBy(key, date_col)
        .agg(
            *(
                _estimate_distinct_count(days).alias(name)
                for name, days in lookback_days.items()
            )
        )
    )


def _estimate_distinct_count(days: int) -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg(F.when(F.col("span") == days, F.col("part")))
    )
