"""Time-based joins and aggregations per key that avoid a per-key cross join."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import total
from lodgemart.functions.dates import MICROSECOND, day_of, epoch_micros, time_bucket
from lodgemart.operators.joins import adaptive_join
from lodgemart.operators.rows import sum_by_key, union_all
from lodgemart.operators.running import with_running_aggregates


def filter_near_events(
    df: DataFrame,
    events: DataFrame,
    key: str,
    row_time: str,
    event_time: str,
    lookback: timedelta,
) -> DataFrame:
    """Keep rows from ``lookback`` before their key's first event until its last event (exclusive).

    Prefilters a large table before exact per-event processing, without duplicating rows.
    """
    bounds = events.groupBy(key).agg(
        (F.min(event_time) - F.lit(lookback)).alias("_earliest"),
        F.max(event_time).alias("_latest"),
    )
    time = F.col(row_time).cast("timestamp_ntz")
    return (
        adaptive_join(df, bounds, key)
        .filter((time >= F.col("_earliest")) & (time < F.col("_latest")))
        .select(df.columns)
    )


def sum_daily_before_events(
    counts: DataFrame, events: DataFrame, key: str, day: str, event_time: str, days: int
) -> DataFrame:
    """Sum ``counts`` per key and day, for days in the lookback window of any of the key's events.

    A day is in a window if its midnight is strictly before the event, by at most ``days`` days.
    ``windows`` is the number of windows that contain the day. To avoid a range join, each event
    adds 1 to a running sum on its window's first day and subtracts 1 after its last day.
    """
    last_day = day_of(F.col(event_time) - F.lit(MICROSECOND))
    start = F.struct(
        F.date_sub(last_day, days - 1).alias(day), F.lit(1).alias("windows")
    )
    end = F.struct(F.date_add(last_day, 1).alias(day), F.lit(-1).alias("windows"))
    deltas = events.dropna(subset=[key, event_time]).select(
        key, F.inline(F.array(start, end))
    )
    in_range = filter_near_events(
        counts, events, key, day, event_time, timedelta(days=days)
    )
    return (
        sum_by_key(
            union_all([in_range.withColumn("_rows", F.lit(1)), deltas]), key, day
        )
        .withColumn(
            "windows", F.sum("windows").over(Window.partitionBy(key).orderBy(day))
        )
        .filter((F.col("_rows") > 0) & (F.col("windows") > 0))
        .drop("_rows")
    )


def as_of_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    tolerance: timedelta,
) -> DataFrame:
    """Join each row to its key's latest event at or before the row's time.

    Ties are broken by the greatest values in the remaining event columns. Event columns are null
    if no event is within ``tolerance``, or if the key or time is null. The inputs must share no
    column names except the keys, and neither should contain large groups of exact duplicates.
    """
    event_cols = [
        event_time,
        *(name for name in events.columns if name not in (*keys, event_time)),
    ]
    value_cols = [name for name in df.columns if name not in (*keys, row_time)]
    timeline = union_all(
        [
            df.withColumn("_is_row", F.lit(True)),
            events.dropna(subset=[*keys, event_time]).select(
                *keys,
                F.col(event_time).alias(row_time),
                F.lit(False).alias("_is_row"),
                F.struct(*event_cols).alias("_event"),
            ),
        ]
    )
    # Salt with a hash so that many rows with the same or a null time can be split across slices.
    timeline = timeline.withColumn(
        "_spread", F.pmod(F.hash("_event", *value_cols), F.lit(1 << 15))
    )
    order = [F.asc_nulls_first(row_time), "_is_row", "_spread"]
    joined = with_running_aggregates(
        timeline, keys, order, _event=(F.max, "_event")
    ).filter("_is_row")

    age = F.col(row_time) - F.col("_event")[event_time]
    event = F.when(age <= F.lit(tolerance), F.col("_event"))
    return joined.select(*df.columns, *(event[name].alias(name) for name in event_cols))


def with_trailing_totals(
    anchors: DataFrame,
    facts: DataFrame,
    key: str,
    time: str,
    lookback: timedelta,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add per-key sums of ``facts`` over a trailing window to each distinct row of ``anchors``.

    The window is ``[time - lookback, time)``; an empty window sums to 0. Both inputs must have the
    ``key`` and ``time`` columns, and rows where either is null are dropped.

    Time is split into blocks of length ``lookback``, so each window is a prefix of one block plus
    a suffix of the previous one: one forward and one backward running sum. Totals are never
    subtracted, so an extreme value outside a window cannot cause precision loss.
    """

    def explode_directions(df: DataFrame, is_fact: bool) -> DataFrame:
        block = time_bucket(time, lookback)
        prefix = F.struct(F.lit(1).alias("_direction"), block.alias("_block"))
        suffix_block = block if is_fact else block - 1
        suffix = F.struct(F.lit(-1).alias("_direction"), suffix_block.alias("_block"))
        return df.dropna(subset=[key, time]).select(
            "*",
            F.lit(int(is_fact)).alias("_is_fact"),
            F.inline(F.array(prefix, suffix)),
        )

    fact_totals = facts.groupBy(key, time).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    timeline = union_all(
        [
            explode_directions(fact_totals, is_fact=True),
            explode_directions(anchors, is_fact=False),
        ]
    )
    # At equal offsets, a fact sorts after the anchor going forward and before it going backward.
    offset = F.pmod(epoch_micros(time), F.lit(lookback // MICROSECOND))
    timeline = timeline.withColumn(
        "_place", F.col("_direction") * (offset * 2 + F.col("_is_fact"))
    )
    sums = {name: (F.sum, name) for name in value_cols}
    return (
        with_running_aggregates(
            timeline, [key, "_block", "_direction"], ["_place"], **sums
        )
        .filter(F.col("_is_fact") == 0)
        .groupBy(anchors.columns)
        .agg(*(total(name).alias(name) for name in value_cols))
    )
