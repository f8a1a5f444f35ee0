"""Count proximity matches between ids with multiple versions, using bitmaps over tiles of ids.

Checking whether two sets of timestamps are close is a set intersection, which a running sum cannot
count. Each key's ids are hash-partitioned into tiles, and a sweep line over each pair of tiles
tracks one bit per id. The cost is quadratic in the tile count, but id pairs never become rows.
"""

from collections.abc import Iterator
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.dates import MICROSECOND, epoch_micros
from lodgemart.functions.numbers import ceil_div
from lodgemart.operators.joins import lookup_join
from lodgemart.sinks.scratch import materialize

IDS_PER_TILE = 2048


def find_tiled_matches(
    versions: DataFrame, ids: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Return partial aggregates per ``id``: ``matches`` with smaller ids and their ``first_id``.

    ``versions`` has ``key``, ``value``, ``id`` and ``time``. Only ids in ``ids`` are considered,
    and a match counts only if at least one of its two ids is ``scattered``.
    """
    scattered = F.col("scattered")
    tile_counts = ids.groupBy("key").agg(
        ceil_div(F.count_if(scattered), IDS_PER_TILE).alias("front"),
        ceil_div(F.count_if(~scattered), IDS_PER_TILE).alias("back"),
    )
    scattered_tiles = F.col("front")
    other_tiles = F.col("back")
    id_hash = F.xxhash64("id")
    tile_assignments = lookup_join(
        ids, tile_counts.filter(scattered_tiles > 0), ["key"]
    ).select(
        "key",
        "id",
        F.when(scattered, F.pmod(id_hash, scattered_tiles))
        .otherwise(scattered_tiles + F.pmod(id_hash, other_tiles))
        .alias("tile"),
        F.when(scattered, scattered_tiles + other_tiles)
        .otherwise(scattered_tiles)
        .alias("partners"),
    )
    version = F.struct("id", "value", epoch_micros("time").alias("time"))
    tiles = materialize(
        lookup_join(versions, tile_assignments, ["key", "id"])
        .groupBy("key", "tile", "partners")
        .agg(F.sort_array(F.collect_list(version)).alias("ours"))
    )
    paired_tile = F.explode(F.sequence(F.lit(0), F.col("partners") - 1)).alias("tile")
    right = tiles.select("key", "tile", F.col("ours").alias("theirs"))
    pairs = tiles.select("key", paired_tile, "ours").join(
        right.hint("merge"), ["key", "tile"]
    )
    template = ids.select(
        "key", "id", F.col("id").alias("first_id"), F.lit(0).cast("long")
    )
    template = template.toDF("key", "id", "first_id", "matches")
    return pairs.mapInArrow(
        _make_sweep_function(tolerance // MICROSECOND, template.columns),
        template.schema,
    )


def _make_sweep_function(reach: int, column_names: list[str]):
    """Build a self-contained ``mapInArrow`` function, so executors need not import this module."""

    def build_match_bitmaps(
        left: list[np.ndarray], right: list[np.ndarray]
    ) -> np.ndarray:
        """Return a bitmap of matching right ids per left version. Bits toggle at interval edges."""
        ids, values, times = right
        new_id = ids[1:] != ids[:-1]
        boundaries = new_id | (values[1:] != values[:-1]) | (np.diff(times) > 2 * reach)
        is_start = np.append(True, boundaries)
        is_end = np.append(boundaries, True)
        bit = np.tile(np.cumsum(np.append(False, new_id))[is_start], 2)
        all_times = np.concatenate(
            [times[is_start] - reach, times[is_end] + reach + 1, left[2]]
        )
        all_values = np.concatenate([values[is_start], values[is_end], left[1]])
        ranks = np.argsort(np.lexsort((all_times, all_values)))
        toggles = np.zeros((len(ranks), bit.max() // 64 + 1), np.uint64)
        toggles[ranks[: len(bit)], bit // 64] = 1 << (bit % 64).astype(np.uint64)
        return np.bitwise_xor.accumulate(toggles)[ranks[len(bit) :]]

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, *tiles in zip(batch["key"], batch["ours"], batch["theirs"]):
                left, right = (
                    [np.asarray(field) for field in t.values.flatten()] for t in tiles
                )
                (left_ids, offsets), right_ids = np.unique(
                    left[0], return_index=True
                ), np.unique(right[0])
                matched = np.bitwise_or.reduceat(
                    build_match_bitmaps(left, right), offsets
                )
                num_smaller = np.searchsorted(right_ids, left_ids)[
                    :, None
                ] - 64 * np.arange(matched.shape[1])
                matched &= (1 << num_smaller.clip(0, 64).astype(np.uint64)) - 1

                rows = np.flatnonzero(matched.any(axis=1))
                word = (matched[rows] > 0).argmax(axis=1)
                lowest_bit = np.bitwise_count(
                    ~matched[rows, word] & (matched[rows, word] - 1)
                )
                counts = np.bitwise_count(matched[rows]).sum(axis=1, dtype=np.int64)
                columns = [
                    pa.repeat(key, len(rows)),
                    left_ids[rows],
                    right_ids[64 * word + lowest_bit],
                    counts,
                ]
                yield pa.record_batch(columns, column_names)

    return sweep
