"""Running totals of daily counters and the dates on which they reach a threshold.

Rows are pre-aggregated by key and day, so a window sorts at most one row per day for each key.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import min_if


def cumulative_by_day(
    df: DataFrame, key: str, date_col: str, counters: Mapping[str, str]
) -> DataFrame:
    """Return the row count (``rows``) and each counter's running total per key and day.

    ``counters`` maps output names to counter columns. Null dates sort last.
    A total is null until the counter's first non-null value.
    """
    daily_totals = df.groupBy(key, date_col).agg(
        F.count("*").alias("rows"),
        *(F.sum(counter).alias(name) for name, counter in counters.items()),
    )
    running_window = (
        Window.partitionBy(key)
        .orderBy(F.asc_nulls_last(date_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily_totals.withColumns(
        {name: F.sum(name).over(running_window) for name in counters}
    )


def find_threshold_dates(
    df: DataFrame, key: str, date_col: str, counters: Mapping[str, str], threshold: int
) -> DataFrame:
    """Return, per key, the first date on which each running total was at least ``threshold``.

    ``counters`` maps output names to counter columns. The date is null if the threshold was
    never reached.
    """
    return (
        cumulative_by_day(df, key, date_col, counters)
        .groupBy(key)
        .agg(
            *(
                min_if(F.col(name) >= threshold, date_col).alias(name)
                for name in counters
            )
        )
    )
