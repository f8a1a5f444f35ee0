"""Skew-resistant equi-joins.

Adaptive query execution (AQE) splits a skewed join only when both sides come directly from a
shuffle. Most joins here have a side that was just aggregated on the join key, which prevents that.
``adaptive_join`` re-enables it by reshuffling that side. The other joins salt hot keys explicitly,
at the cost of one extra pass over the key columns, unless a side is small enough to broadcast.
"""

import math
import operator
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgemart.functions.columns import make_unique_name, quoted
from lodgemart.operators.frequent import find_heavy_hitters
from lodgemart.sinks.scratch import materialize

# Minimum share of rows for a key to count as hot. Limits the hot key list to 2,000 hashes.
_MIN_HOT_KEY_SHARE = 0.001
# A hot key's salt buckets are this many times smaller than an average shuffle partition.
_SALTS_PER_PARTITION = 4

# The (min, max) key of each range. The null key's range is (None, None).
KeyRanges = list[tuple]


def adaptive_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a source table to a lookup in a single pass, relying on AQE to handle skew.

    Spark does not track partitioning through a generator. It therefore reshuffles the lookup, and
    downstream steps do not rely on a key's rows being co-located, which would stop AQE from
    splitting skewed partitions.
    """
    opaque_key = F.explode(F.array(key))
    return rows.join(lookup.withColumn(key, opaque_key), key, how).withColumn(
        key, opaque_key
    )


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup with a bounded number of rows per key.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; the result is the same as ``rows.join``.
    The keys of ``rows`` may be scanned twice, so materialize expensive inputs first.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    if _is_broadcastable(lookup) or _is_broadcastable(rows):
        return rows.join(lookup, list(keys), how)
    key_hash = _hash_join_keys(rows, lookup, keys)
    rows, lookup, salt_cols = _salt(
        rows, lookup, key_hash, _find_hot_keys(rows, key_hash), "_salt"
    )
    return rows.join(lookup, [*keys, *salt_cols], how).drop(*salt_cols)


def fan_out_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-many join in which both sides may be skewed.

    ``how`` is ``inner`` or ``left``; the result is the same as ``left.join``. A key that is hot
    on both sides is salted on both, spreading its matches over a grid of salt buckets.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A fan-out cannot be a {how} join")
    if _is_broadcastable(left) and _is_broadcastable(right):
        # Even small inputs can produce too many matches for a single task.
        return left.repartition(get_shuffle_partitions(left.sparkSession)).join(
            right, list(keys), how
        )

    left = materialize(left)
    right = materialize(right)
    key_hash = _hash_join_keys(left, right, keys)
    right_hot_keys = _find_hot_keys(right, key_hash)
    if not right_hot_keys:
        return lookup_join(left, right, keys, how)

    left_hot_keys = _find_hot_keys(left, key_hash)
    salted_left, salted_right, left_salt = _salt(
        left, right, key_hash, left_hot_keys, "_left_salt"
    )
    salted_right, salted_left, right_salt = _salt(
        salted_right, salted_left, key_hash, right_hot_keys, "_right_salt"
    )
    matched = salted_left.join(salted_right, [*keys, *left_salt, *right_salt]).drop(
        *left_salt, *right_salt
    )
    if how == "inner":
        return matched
    unmatched = lookup_join(left, right.select(*keys).distinct(), keys, "anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose keys are absent from ``other_df``, using null-safe equality.

    Intended for inputs that are already reduced to a few rows per key.
    """
    other_df = other_df.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    join_conditions = [F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys]
    return rows.join(other_df, join_conditions, "anti")


def filter_by_key_ranges(
    rows: DataFrame,
    other_df: DataFrame,
    key: str,
    max_ranges: int = 1,
    known_bounds: KeyRanges | None = None,
) -> DataFrame:
    """Filter rows to at most ``max_ranges`` key ranges that cover the keys of ``other_df``.

    Null gets its own range, so no match is lost. When data is stored sorted by key, the scan can
    skip files and pages that a small batch cannot match. If ``known_bounds`` gives the overall
    key bounds, a single range requires no scan of ``other_df``.
    """
    bounds = (
        known_bounds
        if known_bounds is not None and max_ranges == 1
        else _compute_key_ranges(other_df, key, max_ranges)
    )
    predicates = (
        F.isnull(key) if min_key is None else F.col(key).between(min_key, max_key)
        for min_key, max_key in bounds
    )
    return rows.filter(reduce(operator.or_, predicates, F.lit(False)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partition_count(rows: DataFrame, max_partition_bytes: int) -> int:
    """Return the shuffle partition count, increased if needed to cap input bytes per task."""
    shuffle_partitions = get_shuffle_partitions(rows.sparkSession)
    input_bytes = _estimate_input_bytes(rows)
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return (
        max(shuffle_partitions, math.ceil(input_bytes / max_partition_bytes))
        if input_bytes < unknown_size
        else shuffle_partitions
    )


def _compute_key_ranges(rows: DataFrame, key: str, max_ranges: int) -> KeyRanges:
    keys = rows.select(key)
    if max_ranges > 1:
        keys = keys.distinct().repartitionByRange(max_ranges, key)
    by_range = keys.groupBy(F.spark_partition_id() % max_ranges, F.isnull(key))
    bounds = by_range.agg(F.min(key), F.max(key)).collect()
    return [(min_key, max_key) for *_, min_key, max_key in bounds]


def _estimate_input_bytes(rows: DataFrame) -> int:
    plan_leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        plan_leaves.apply(index).stats().sizeInBytes()
        for index in range(plan_leaves.size())
    )


def _is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the input size or estimated output size is within the broadcast threshold.

    The output estimate alone is not enough: for a join, it is the product of both sides' sizes.
    """
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    plan = rows._jdf.queryExecution().optimizedPlan()
    return min(_estimate_input_bytes(rows), plan.stats().sizeInBytes()) <= threshold


def _hash_join_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys after casting them to the common types of both sides."""
    common_schema = left.select(*keys).union(right.select(*keys)).schema
    return F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, common_schema))
    )


def _find_hot_keys(rows: DataFrame, key_hash: Column) -> dict[int, int]:
    """Map the hash of each key large enough to fill half a partition to its salt bucket count."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    min_share = max(0.5 / num_partitions, _MIN_HOT_KEY_SHARE)
    return {
        hash_value: math.ceil(_SALTS_PER_PARTITION * num_partitions * count / total)
        for hash_value, count, total in find_heavy_hitters(
            rows, key_hash, min_share
        ).collect()
    }


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    key_hash: Column,
    hot_keys: dict[int, int],
    salt_col: str,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt the hot keys on one side and replicate the other side's rows to every salt bucket."""
    if not hot_keys:
        return skewed_df, replicated_df, []
    salt_col = make_unique_name(salt_col, [*skewed_df.columns, *replicated_df.columns])
    salt_count = _get_salt_count(key_hash, hot_keys)
    # The partition id spreads out exact duplicates and, unlike a random salt, is stable on retry.
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *_get_hashable_columns(skewed_df)),
        salt_count,
    )
    return (
        skewed_df.withColumn(
            salt_col, F.when(salt_count > 1, salt).otherwise(0).cast("int")
        ),
        replicated_df.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
        ),
        [salt_col],
    )


def _get_hashable_columns(rows: DataFrame) -> Iterator[Column]:
    """Yield all columns, casting maps and variants to string because Spark cannot hash them."""
    for name, dtype in rows.dtypes:
        column = F.col(quoted(name))
        yield column.cast("string") if "map<" in dtype or "variant" in dtype else column


def _get_salt_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(list(hot_keys.values()))
    )
    return F.coalesce(salt_counts[key_hash], F.lit(1))
