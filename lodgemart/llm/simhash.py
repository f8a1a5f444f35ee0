"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Distinct fingerprints are compared exactly, one pair of tiles at a time, using XOR and popcount.
Tiles are ordered by popcount, and two tiles whose counts differ by more than the radius are never
paired. To avoid work that is quadratic in the corpus size, tiles are built within hash buckets
called *cells*: fingerprints within the radius differ in at most ``radius`` of their bit
blocks, so they share a cell (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web
Crawling", 2007). A skewed cell simply has more tiles, whose pairs are spread across tasks.
"""

from collections.abc import Iterator
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodgemart.llm.batches import (
    PackedTexts,
    is_word_byte,
    offsets,
    concat_ranges,
    runs,
    with_text_columns,
)
from lodgemart.llm.frames import unique_column_name
from lodgemart.operators.graph import find_component_roots
from lodgemart.operators.joins import lookup_join
from lodgemart.sinks.scratch import materialize, materialize_counting

_SEED = 42
_TILES_PER_CELL = 8
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def simhash_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 3,
    tile: int = 512,
    key_blocks: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``leads`` per row.

    Fingerprints come from ``with_fingerprints`` and are linked if their Hamming distance is at most
    ``radius``. ``component_id`` is the smallest id in the connected component, and ``leads`` flags
    that document as canonical. The result depends neither on ``tile``, the target number of
    fingerprints per tile, nor on ``key_blocks``, the number of bit blocks in a cell key, which
    defaults to the fewest needed to populate all cells.

    Null and empty texts have fingerprint zero and are linked as usual. Rows with a null id are
    linked too but rank last, and a group of only such rows has a null id. Duplicate rows each get
    the same result. If several texts share the smallest id, the one with the lowest ``text_hash``
    is canonical. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radius < 64 or tile < 1:
        raise ValueError("The radius must be 0 to 63 bits, and the tile size positive")
    hashed = with_fingerprints(docs.select("doc_id", "text"), shingle)
    rows = materialize(
        hashed.select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint")
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    fingerprints, count = materialize_counting(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("best"))
    )

    num_cells = count // (tile * _TILES_PER_CELL) + 1
    cells = _assign_cells(
        fingerprints,
        radius,
        key_blocks or _count_key_blocks(radius, num_cells),
        num_cells,
    )
    edges = build_tile_pairs(cells, radius, tile).mapInArrow(
        lambda pairs: _compare_tiles(pairs, radius), "node long, hub long"
    )
    roots = find_component_roots(materialize(edges)).withColumnRenamed(
        "node", "fingerprint"
    )

    components = fingerprints.join(roots, "fingerprint", "left")
    components = materialize(
        components.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    canonical_docs = components.groupBy("root").agg(F.min("best").alias("leader"))
    canonical_lookup = lookup_join(components.drop("best"), canonical_docs, ["root"])
    return lookup_join(rows, canonical_lookup, ["fingerprint"]).select(
        *rows.columns,
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("leads"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3
) -> DataFrame:
    """Return one canonical row, with all its columns, for each group from ``simhash_groups``."""
    join_key = unique_column_name(docs, "_key")
    canonical_docs = simhash_groups(docs, shingle, radius).filter("leads")
    # A single key column lets the join reuse the deduplication shuffle.
    return (
        docs.withColumn(join_key, F.concat_ws(":", "doc_id", F.xxhash64("text")))
        .dropDuplicates([join_key])
        .join(
            canonical_docs.select(
                F.concat_ws(":", "doc_id", "text_hash").alias(join_key)
            ).distinct(),
            join_key,
        )
        .drop(join_key)
    )


def with_fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint`` of the bits set in more than half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle`` words (or all
    words if there are fewer) joined by spaces and hashed with XXH64. Every occurrence is counted.
    """
    if shingle < 1:
        raise ValueError("A shingle must have at least one word")
    return with_text_columns(
        docs, lambda texts: [_compute_fingerprints(texts, shingle)], "fingerprint long"
    )


def build_tile_pairs(cells: DataFrame, radius: int, tile: int) -> DataFrame:
    """Return the candidate tile pairs per ``cell`` as fingerprint arrays ``ours`` and ``theirs``."""
    cells = cells.withColumn("ones", F.bit_count("fingerprint"))
    popcount_window = Window.partitionBy("cell").orderBy("ones")
    radius_window = popcount_window.rangeBetween(Window.unboundedPreceding, radius)
    layout = cells.groupBy("cell", "ones").count()
    layout = layout.withColumns(
        {
            "before": F.sum("count").over(popcount_window) - F.col("count"),
            "reach": F.floor((F.sum("count").over(radius_window) - 1) / tile),
        }
    )
    position = F.col("before") + F.pmod(F.xxhash64("fingerprint"), "count")
    tiles = materialize(
        lookup_join(cells, materialize(layout), ["cell", "ones"])
        .groupBy("cell", F.floor(position / tile).alias("tile"))
        .agg(F.collect_list("fingerprint").alias("ours"), F.max("reach").alias("reach"))
    )
    right_tiles = tiles.select("cell", "tile", F.col("ours").alias("theirs"))
    return (
        tiles.select(
            "cell", F.explode(F.sequence("tile", "reach")).alias("tile"), "ours"
        )
        .join(right_tiles, ["cell", "tile"])
        .select("ours", "theirs")
    )


def _compute_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    packed = PackedTexts([b" ".join(text.lower().split()) for text in texts])
    starts, ends = runs(is_word_byte(packed.units))
    word_counts = packed.count(starts)
    shingle_counts = np.maximum(word_counts - shingle + 1, word_counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
    first_words = concat_ranges(offsets(word_counts)[:-1], shingle_counts)
    last_words = first_words + np.minimum(word_counts, shingle)[text_indices] - 1

    data = packed.units.tobytes()
    bounds = zip(starts[first_words].tolist(), ends[last_words].tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in bounds], "<u8"
    )
    # For each byte position of the hashes, build a 256-bin histogram per text.
    bin_offsets = text_indices * 256
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(votes) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _count_key_blocks(radius: int, num_cells: int) -> int:
    return next(n for n in range(1, 64) if 2 ** (64 * n // (radius + n)) >= num_cells)


def _assign_cells(
    fingerprints: DataFrame, radius: int, key_blocks: int, num_cells: int
) -> DataFrame:
    """Hash each fingerprint into one of ``num_cells`` cells for every combination of key blocks."""
    num_blocks = radius + key_blocks
    bounds = [64 * block // num_blocks for block in range(num_blocks + 1)]
    masks = [2**high - 2**low for low, high in pairwise(bounds)]
    cell_ids = []
    for i, key_masks in enumerate(combinations(masks, key_blocks)):
        key = F.col("fingerprint").bitwiseAND(
            int(np.uint64(sum(key_masks)).astype(np.int64))
        )
        cell_ids.append(F.pmod(F.xxhash64(key), F.lit(num_cells)) + i * num_cells)
    return fingerprints.select(
        "fingerprint", F.explode(F.array(*cell_ids)).alias("cell")
    )


def _compare_tiles(
    pairs: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per matched fingerprint and tile pair, regardless of its number of matches."""
    for batch in pairs:
        for left, right in zip(batch["ours"], batch["theirs"]):
            left = left.values.to_numpy()
            right = right.values.to_numpy()
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            matches = np.flatnonzero((distances <= radius) & (distances > 0))
            if len(matches):
                yield _build_star_edges(
                    left[matches // len(right)], right[matches % len(right)]
                )


def _build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Map each ``node`` in the edges to its ``hub``, the smallest node in its connected component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    parents = np.arange(len(nodes))
    while (parents[endpoints[0]] != parents[endpoints[1]]).any():
        np.minimum.at(
            parents, parents[endpoints].max(axis=0), parents[endpoints].min(axis=0)
        )
        while (parents != parents[parents]).any():
            parents = parents[parents]
    return pa.record_batch({"node": nodes, "hub": nodes[parents]})
