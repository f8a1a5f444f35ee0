"""Merge batches of changes into a table, at a cost that scales with batch size, not table size.

Each operation is atomic and applies to the table version it started from. Passing a ``batch``
makes it idempotent, so a redelivered batch is skipped. The table's partition layout must depend
only on its key columns.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lodgemart.functions.numbers import floor_div
from lodgemart.operators.joins import (
    KeyRanges,
    lookup_join,
    filter_by_key_ranges,
    null_safe_anti_join,
)
from lodgemart.operators.rows import union_all
from lodgemart.sinks.folder import Folder
from lodgemart.sinks.layouts import PartitionLayout
from lodgemart.sinks.table import Batch, Partitions, Table, partition_of

# Compact a partition once appends have spread it over more than this many folders.
MAX_FOLDERS_PER_PARTITION = 16
# Maximum number of key ranges pushed down to the target table scan.
_LOOKUP_RANGES = 64
# Above this many keys the ranges prune very little, and checking each row against them is slow.
_MAX_KEYS_IN_RANGES = 16 * _LOOKUP_RANGES
# Maximum number of keys broadcast to filter the target table during its scan.
_MAX_BROADCAST_KEYS = 100_000
# Average rows compared and written per task, and the maximum allowed for a single writer bucket.
_ROWS_PER_TASK = 250_000
_MAX_ROWS_PER_WRITER = 4 * _ROWS_PER_TASK
# Bytes of existing files per task. Kept low so that highly compressed files do not overload a task.
_STORED_BYTES_PER_TASK = 4 << 20

# Reduces a DataFrame to one row per key.
Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _BatchStats:
    """A batch's target partitions, key bounds, row count and approximate distinct key count."""

    partitions: Partitions
    span: KeyRanges
    rows: int
    keys: int


def merge(
    table: Table, changes_df: DataFrame, reducer: Reducer, batch: Batch = None
) -> None:
    """Merge changes with the existing rows by key and rewrite the affected partitions.

    Best suited to time-partitioned tables, where a batch affects only a few recent partitions.
    """
    with table.pinned():
        if table.has_batch(batch):
            return
        if not table.exists():
            table.replace(reducer(changes_df), batch)
            return
        partitions = table.partitions_of(changes_df)
        table.replace_partitions(
            reducer(table.read(partitions).unionByName(changes_df)), partitions, batch
        )


def upsert(
    table: Table, changes_df: DataFrame, reducer: Reducer, batch: Batch = None
) -> None:
    """Upsert changes into a keyed table. Unlike ``merge``, this writes only new or changed rows.

    ``reducer`` must return the same result if some of a key's rows have already been reduced.
    """
    with table.pinned():
        if table.has_batch(batch):
            return
        if not table.exists():
            table.revise(reducer(changes_df), batch)
            return
        key = table.keys[0]
        stats = _compute_batch_stats(table, key, changes_df)
        existing_df = table.read_by_key(
            stats.partitions,
            lambda df: _filter_candidate_rows(df, key, changes_df, stats),
        )
        # Both sides are already partitioned by key, so merging and comparing them needs no shuffle.
        merged_df = reducer(existing_df.unionByName(reducer(changes_df)))
        table.revise(
            _get_distinct_new_rows(_union_with_stored(merged_df, existing_df)), batch
        )


def replace_keys(
    table: Table,
    keys: Sequence[str],
    stale_df: DataFrame,
    df: DataFrame,
    batch: Batch = None,
) -> None:
    """Delete the existing rows whose keys appear in ``stale_df`` and insert ``df``.

    ``stale_df`` must include every key in ``df``; keys found only in ``stale_df`` are deleted.
    Key comparison is null-safe.
    """
    with table.pinned():
        if table.has_batch(batch):
            return
        if not table.exists():
            table.replace(df, batch)
            return
        partitions = table.partitions_of(stale_df)
        unchanged_df = null_safe_anti_join(table.read(partitions), stale_df, keys)
        table.replace_partitions(unchanged_df.unionByName(df), partitions, batch)


def append_new(table: Table, key: str, df: DataFrame, batch: Batch = None) -> None:
    """Append the distinct rows that are not already in the table, using null-safe comparison.

    Reads only the Parquet pages that may contain a ``key`` from the batch. Rows are deduplicated
    in the task that writes them, unless key skew requires redistributing them first.
    """
    with table.pinned():
        if table.has_batch(batch):
            return
        existing_df, partition_bytes = df.limit(0), {}
        if table.exists():
            stats = _compute_batch_stats(table, key, df)
            existing_df = _filter_candidate_rows(
                table.read(stats.partitions), key, df, stats
            )
            if stats.keys > _MAX_BROADCAST_KEYS:
                # With this many keys few rows are pruned, so use partition sizes to avoid a count.
                partition_bytes = table.sizes(stats.partitions)
        combined_df = _union_with_stored(df, existing_df)
        repartitioned_df = _repartition_for_write(
            combined_df, table.layout, partition_bytes
        )
        new_df = _get_distinct_new_rows(
            combined_df if repartitioned_df is None else repartitioned_df
        ).select(df.columns)
        table.append(new_df, batch, placed=repartitioned_df is not None)


def read_matching_rows(table: Table, key: str, df: DataFrame) -> DataFrame:
    """Return table rows whose ``key`` is in ``df`` (null-safe), reading only the relevant pages."""
    (key_count,) = df.agg(F.approx_count_distinct(key)).first()
    candidates_df = filter_by_key_ranges(
        table.read(table.partitions_of(df)), df, key, _choose_range_count(key_count)
    )
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(key).alias("_key")
    keys_df = df.select(join_key).distinct()
    return lookup_join(
        candidates_df.select("*", join_key), keys_df, ["_key"], "semi"
    ).drop("_key")


def compact(table: Table, max_folders: int = MAX_FOLDERS_PER_PARTITION) -> None:
    """Compact the smaller folders of each partition that has more than ``max_folders``.

    The largest folders are skipped while each is bigger than all smaller ones combined. A row is
    therefore rewritten only when its folder at least doubles, a logarithmic number of times.
    """
    locations_by_partition = defaultdict(list)
    to_compact = []
    for location in table.locations():
        locations_by_partition[partition_of(location)].append(location)
    for locations in locations_by_partition.values():
        if len(locations) > max_folders:
            candidates = sorted(
                (Folder(table.spark, path).size(), path) for path in locations
            )
            while candidates and candidates[-1][0] > sum(
                size for size, _ in candidates[:-1]
            ):
                candidates.pop()
            to_compact += [path for _, path in candidates]
    if to_compact:
        table.unite(to_compact)


def _choose_range_count(key_count: int) -> int:
    return _LOOKUP_RANGES if key_count <= _MAX_KEYS_IN_RANGES else 1


def _compute_batch_stats(table: Table, key: str, df: DataFrame) -> _BatchStats:
    """Compute batch statistics in the same pass that collects the batch's partitions."""
    metric_exprs = [
        F.count("*").alias("rows"),
        F.approx_count_distinct(key).alias("keys"),
        F.min(key).alias("least"),
        F.max(key).alias("greatest"),
        F.bool_or(F.isnull(key)).alias("has_null"),
    ]
    observation = Observation()
    partitions = table.partitions_of(df.observe(observation, *metric_exprs))
    # Unpartitioned tables skip that pass, and Spark reports no observed metrics for empty input.
    metrics = observation.get if partitions else df.agg(*metric_exprs).first()
    key_bounds = [(None, None)] if metrics["has_null"] else []
    if metrics["least"] is not None:
        key_bounds.append((metrics["least"], metrics["greatest"]))
    return _BatchStats(partitions, key_bounds, metrics["rows"], metrics["keys"])


def _filter_candidate_rows(
    existing_df: DataFrame, key: str, batch_df: DataFrame, stats: _BatchStats
) -> DataFrame:
    """Filter existing rows to the batch's keys without shuffling them. May keep false positives."""
    candidates_df = filter_by_key_ranges(
        existing_df, batch_df, key, _choose_range_count(stats.keys), stats.span
    )
    if stats.keys > _MAX_BROADCAST_KEYS:
        return candidates_df
    keys_df = batch_df.select(F.col(key).alias("_key"))
    if stats.rows > _MAX_BROADCAST_KEYS:
        keys_df = keys_df.distinct()
    return candidates_df.join(
        F.broadcast(keys_df), F.col(key).eqNullSafe(F.col("_key")), "semi"
    )


def _union_with_stored(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    return union_all([df, existing_df.withColumn("_stored", F.lit(True))])


def _get_distinct_new_rows(combined_df: DataFrame) -> DataFrame:
    """Deduplicate rows and drop those already stored, in a single aggregation."""
    counts_df = combined_df.groupBy(combined_df.drop("_stored").columns).agg(
        F.count("_stored").alias("_seen")
    )
    return counts_df.filter(F.col("_seen") == 0).drop("_seen")


def _repartition_for_write(
    df: DataFrame,
    layout: PartitionLayout | None,
    partition_bytes: Mapping[str | None, int],
) -> DataFrame | None:
    """Add ``_partition`` and ``_writer`` columns and repartition by them.

    Returns None if there is no layout, there are no rows, or a writer bucket is too large. A later
    grouping that includes both columns needs no further shuffle. If ``partition_bytes`` is given,
    existing row counts are estimated from it to avoid a scan.
    """
    if layout is None:
        return None
    distribution_cols = {"_partition": layout.value(), "_writer": layout.writer()}
    df = df.withColumns(distribution_cols)
    to_count_df = df.filter(F.isnull("_stored")) if partition_bytes else df
    by_partition = (
        to_count_df.groupBy(*distribution_cols)
        .count()
        .groupBy(F.col("_partition").cast("string"))
    )
    counts = by_partition.agg(F.max("count"), F.sum("count")).collect()
    if not counts or any(max_rows > _MAX_ROWS_PER_WRITER for _, max_rows, _ in counts):
        return None
    row_estimates = {
        partition: total_rows
        + partition_bytes.get(partition, 0) * _ROWS_PER_TASK // _STORED_BYTES_PER_TASK
        for partition, _, total_rows in counts
    }
    num_tasks = math.ceil(sum(row_estimates.values()) / _ROWS_PER_TASK)
    return (
        _spread(df, row_estimates, num_tasks)
        if partition_bytes
        else df.repartition(num_tasks, *distribution_cols)
    )


def _spread(
    df: DataFrame, row_estimates: Mapping[str | None, int], num_tasks: int
) -> DataFrame:
    """Hash-distribute each partition's rows over a range of tasks proportional to its size.

    Hashing the whole row colocates exact duplicates but spreads out the versions of a key,
    however many are stored.
    """
    *offsets, total_rows = accumulate(row_estimates.values(), initial=0)
    ranges_df = df.sparkSession.createDataFrame(
        pa.table(
            {
                "_name": list(row_estimates),
                "_start": offsets,
                "_size": list(row_estimates.values()),
            }
        ),
        "_name string, _start long, _size long",
    )
    row_hash = F.xxhash64(*df.drop("_stored", "_partition", "_writer").columns)
    position = F.col("_start") + F.pmod(row_hash, F.col("_size"))
    join_condition = F.col("_name").eqNullSafe(F.col("_partition").cast("string"))
    return (
        df.join(F.broadcast(ranges_df), join_condition, "left")
        .withColumn(
            "_writer",
            floor_div(position, math.ceil(total_rows / num_tasks)).cast("int"),
        )
        .select(df.columns)
        .repartitionById(num_tasks, "_writer")
    )
