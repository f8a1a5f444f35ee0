"""For each id, count the smaller ids that have the same value within a time tolerance.

A client that resends one record a million times under new ids produces half a trillion matches, so
pairs are enumerated only in sparse time slots. In dense (``crowded``) slots, matches are counted
instead: closely spaced versions of an id are merged into an interval, and running sums count the
interval overlaps. An id with multiple intervals is flagged ``scattered``. It could overlap another
id twice, unless that id is a single timestamp (``instant``), so ``find_tiled_matches``
deduplicates those overlaps using bitmap unions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import has_multiple_values, min_if
from lodgemart.functions.dates import MICROSECOND, time_bucket
from lodgemart.operators.joins import lookup_join
from lodgemart.operators.running import with_running_aggregates
from lodgemart.operators.sessions import build_session_fragments, merge_sessions
from lodgemart.operators.tiles import find_tiled_matches
from lodgemart.sinks.scratch import materialize, materialize_counting

_ID_COLUMNS = ["key", "id"]
_GROUP_COLUMNS = ["key", "value"]
_CELL_COLUMNS = [*_GROUP_COLUMNS, "slot"]
# Slot length as a multiple of the tolerance, large enough that few rows need a second slot.
_SLOT_LENGTH = 6


def find_close_predecessors(
    df: DataFrame, tolerance: timedelta, max_pairwise_rows: int = 100
) -> DataFrame:
    """Return the ``first_id`` and count of ``matches`` among smaller ids, per ``key`` and ``id``.

    Two rows match if they have the same ``key`` and ``value`` and their ``time`` differs by at
    most ``tolerance``. An id may have multiple rows (versions); each smaller id is counted once
    regardless of how many versions it matches. Ids with no smaller match are omitted. All columns
    must be non-null. ``max_pairwise_rows`` is the row limit for comparing a time slot pairwise.
    It does not affect the result.
    """
    slotted_rows = _explode_into_slots(materialize(df), tolerance)
    shared_slots = (
        slotted_rows.groupBy(*_CELL_COLUMNS)
        .agg(
            has_multiple_values("id").alias("shared"),
            (F.count("*") > max_pairwise_rows).alias("crowded"),
        )
        .filter("shared")
    )
    shared_slots, dense_slot_count = materialize_counting(
        shared_slots, F.col("crowded")
    )
    candidates = materialize(
        lookup_join(slotted_rows, shared_slots, _CELL_COLUMNS).distinct()
    )
    density_flags = candidates.groupBy(*_ID_COLUMNS).agg(
        F.bool_or("crowded").alias("in_crowd")
    )
    candidates = materialize(lookup_join(candidates, density_flags, _ID_COLUMNS))
    pairwise_matches = _match_by_pairs(candidates.filter(~F.col("crowded")), tolerance)
    if not dense_slot_count:
        return pairwise_matches

    session_keys = [*_GROUP_COLUMNS, "id"]
    max_gap = 2 * tolerance
    fragments = materialize(
        build_session_fragments(
            candidates.filter("in_crowd"), session_keys, "time", max_gap
        )
    )
    intervals = materialize(merge_sessions(fragments, session_keys, max_gap))
    is_multi_interval = F.count("*") > 1
    is_instant = ~is_multi_interval & (F.min("session_start") == F.max("session_end"))
    interval_flags = intervals.groupBy(*_ID_COLUMNS).agg(
        is_multi_interval.alias("scattered"), is_instant.alias("instant")
    )
    interval_flags = materialize(interval_flags)

    counted_matches = _match_by_counting(
        _rank_spans(lookup_join(intervals, interval_flags, _ID_COLUMNS), tolerance)
    )
    # A fragment's two endpoints cover every match of the versions between them.
    endpoints = F.explode(
        F.array_distinct(F.array("session_start", "session_end"))
    ).alias("time")
    tiled_matches = find_tiled_matches(
        fragments.select(*session_keys, endpoints),
        interval_flags.filter(~F.col("instant")),
        tolerance,
    )
    return (
        pairwise_matches.unionByName(counted_matches)
        .unionByName(tiled_matches)
        .groupBy(*_ID_COLUMNS)
        .agg(F.min("first_id").alias("first_id"), F.sum("matches").alias("matches"))
    )


def _explode_into_slots(df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Replicate each row into every ``slot`` that could contain a later match."""
    time = F.col("time")
    slot_duration = tolerance * _SLOT_LENGTH
    slots = F.sequence(
        time_bucket(time, slot_duration),
        time_bucket(time + F.lit(tolerance), slot_duration),
    )
    return df.select(*_GROUP_COLUMNS, "id", "time", F.explode(slots).alias("slot"))


def _match_by_pairs(df: DataFrame, tolerance: timedelta) -> DataFrame:
    """Self-join to find the matches in which at least one id has no rows in a dense slot."""
    other_df = df.select(
        *_CELL_COLUMNS, F.struct("id", "time", "in_crowd").alias("other")
    )
    within_tolerance = F.abs(F.col("time") - F.col("other.time")) <= F.lit(tolerance)
    return (
        df.join(other_df, _CELL_COLUMNS)
        .filter(within_tolerance & (F.col("other.id") < F.col("id")))
        .filter(~(F.col("in_crowd") & F.col("other.in_crowd")))
        .groupBy(*_ID_COLUMNS)
        .agg(
            F.min("other.id").alias("first_id"),
            F.count_distinct("other.id").alias("matches"),
        )
    )


def _rank_spans(intervals: DataFrame, tolerance: timedelta) -> DataFrame:
    """Rank the start times of single-interval ids and find the rank range each interval matches.

    The range is ``[low, high)``, and ``starts`` is the total number of ranks. A pair of
    single-interval ids is matched from the one that starts first, so for those ids ``low``
    immediately follows the id's ``own`` rank.
    """
    interval_cols = [*_GROUP_COLUMNS, "id", "scattered", "instant", "session_start"]
    is_multi_interval = F.col("scattered")
    start = F.col("session_start")
    bounds = {
        "low": F.when(is_multi_interval, start - F.lit(tolerance)).otherwise(start),
        "high": F.col("session_end") + F.lit(tolerance + MICROSECOND),
    }
    boundary_events = intervals.withColumns(bounds).unpivot(
        interval_cols, [*bounds], "edge", "time"
    )
    is_start = ~is_multi_interval & (F.col("edge") == "low")
    return (
        with_running_aggregates(
            boundary_events,
            _GROUP_COLUMNS,
            ["time", is_start, "id"],
            rank=(F.sum, is_start.cast("long")),
        )
        .groupBy(*interval_cols)
        .agg(
            F.max("rank_overall").alias("starts"),
            *(min_if(F.col("edge") == bound, "rank").alias(bound) for bound in bounds),
        )
        .withColumn("own", F.when(~is_multi_interval, F.col("low") - 1))
    )


def _match_by_counting(intervals: DataFrame) -> DataFrame:
    """Compute partial match counts without enumerating pairs.

    Handles two cases: a pair of single-interval ids, and a multi-interval id with an instant.
    Each case uses a segment tree whose leaves are the ranks. A start is stored as a point in every
    node above its rank, and an interval is decomposed into at most two nodes per level. A point
    and an interval containing it then share exactly one node, where a running count ordered by id
    finds the smaller ids.
    """
    levels = F.sequence(F.lit(0), F.length(F.bin("starts")) - 1)
    tree_entries = (
        intervals.withColumn("level", F.explode(levels))
        .select(*_GROUP_COLUMNS, "id", "level", F.inline(_segment_tree_nodes()))
        .filter(F.col("node").isNotNull())
    )
    is_point = F.col("is_point")
    running_counts = with_running_aggregates(
        tree_entries,
        [*_GROUP_COLUMNS, "tree", "level", "node"],
        ["id", "is_point"],
        points=(F.sum, is_point.cast("long")),
        first_point=(F.min, F.when(is_point, F.col("id"))),
        spans=(F.sum, (~is_point).cast("long")),
        first_span=(F.min, F.when(~is_point, F.col("id"))),
    )
    return running_counts.select(
        *_ID_COLUMNS,
        F.when(is_point, F.col("first_span"))
        .otherwise(F.col("first_point"))
        .alias("first_id"),
        F.when(is_point, F.col("spans")).otherwise(F.col("points")).alias("matches"),
    ).filter(F.col("matches") > 0)


def _segment_tree_nodes() -> Column:
    """Return the nodes at one ``level`` for an interval's ends and its id's point; null if none."""

    def node_at_level(rank: Column) -> Column:
        return F.call_function("shiftright", rank, F.col("level"))

    def build_entry(
        tree: Column, node: Column, condition: Column, is_point: bool
    ) -> Column:
        fields = {
            "tree": tree,
            "node": F.when(condition, node),
            "is_point": F.lit(is_point),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    is_multi_interval = F.col("scattered")
    point_node = node_at_level(F.col("own"))
    start = node_at_level(F.col("low") - 1) + 1
    end = node_at_level(F.col("high"))
    return F.array(
        build_entry(
            is_multi_interval, start, (start < end) & (start % 2 == 1), is_point=False
        ),
        build_entry(
            is_multi_interval, end - 1, (start < end) & (end % 2 == 1), is_point=False
        ),
        build_entry(F.lit(False), point_node, ~is_multi_interval, is_point=True),
        build_entry(F.lit(True), point_node, F.col("instant"), is_point=True),
    )
