"""Sessionize events per key, starting a new session when inactivity exceeds a maximum gap.

Events are pre-aggregated into one fragment per time slot, so the amount of data a task sorts is
bounded by the number of slots rather than the number of events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.dates import time_bucket


def build_session_fragments(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_gap: timedelta,
    counts: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate events to ``session_start``, ``session_end`` and ``counts`` per key and time slot.

    Each slot is ``max_gap`` long, so its events always belong to the same session. Events with a
    null key or timestamp are dropped.
    """
    return (
        events.dropna(subset=[*keys, time_col])
        .groupBy(*keys, time_bucket(time_col, max_gap).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            *counts,
        )
        .drop("_slot")
    )


def merge_sessions(
    fragments: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's fragments or sessions at most ``max_gap`` apart and sum their counts."""
    count_cols = [
        c for c in fragments.columns if c not in (*keys, "session_start", "session_end")
    ]
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        fragments.withColumn(
            "_opens", F.col("session_start") > max_previous_end + F.lit(max_gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .drop("_session")
    )
