"""Parse texts into overlapping phrases, so that equal windows can be indexed in the same shard.

A window's *anchor* is its minimizer, the fixed-length substring with the smallest hash, so equal
windows have equal anchors (Roberts et al., "Reducing Storage Requirements for Biological Sequence
Comparison", 2004). A *phrase* is a run of consecutive windows with the same anchor. As in
prefix-free parsing, each distinct phrase only needs to be indexed once. Two phrases are considered
equal if the 64-bit hashes of both their anchors and their bytes match.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.functions.aggregates import total
from lodgemart.llm.batches import (
    PackedTexts,
    change_mask,
    chunk_slices,
    concat_ranges,
    slices,
)
from lodgemart.operators.joins import get_shuffle_partitions

# Corpus sort order. ``version`` distinguishes different texts that share an id.
POSITION_COLUMNS = ["doc_id", "version", "start"]

_PHRASE_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("digest", "i8"),
        ("doc_id", "i8"),
        ("version", "i4"),
        ("start", "i4"),
        ("windows", "i1"),
        ("lead", "i1"),
        ("copy", "?"),
        ("contested", "?"),
    ]
)
_SHARED_PHRASE_SCHEMA = "doc_id long, version int, start int, windows byte, lead byte, copy boolean, anchor long"
_CHUNK_BYTES = 1 << 16
_TEXT_BYTES_PER_BUCKET = 8 << 20
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def count_anchor_offsets(length: int) -> int:
    """Return the number of anchor offsets per window: a power of four that keeps anchors long."""
    return max(
        count for count in (1, 4, 16, 64) if count == 1 or 3 * count <= 2 * length
    )


def find_shared_phrases(texts: DataFrame, length: int) -> DataFrame:
    """Find phrases that may contain a repeated window, given ``doc_id``, ``version`` and ``data``.

    A phrase spans ``windows`` windows from ``start``, with its ``anchor`` at byte offset ``lead``.
    It is either a ``copy`` of an earlier phrase or shares its anchor with a different phrase.
    """
    # On-disk size is unreliable here, since a repetitive corpus can have any compression ratio.
    (total_bytes,) = texts.agg(total(F.length("data"))).first()
    num_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        total_bytes // _TEXT_BYTES_PER_BUCKET,
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parser = _PhraseParser(length)
        return (
            _partition_phrases(parser.phrases(batch), num_buckets) for batch in batches
        )

    # Sort so that a retried task gets the same batches and emits the same rows for each bucket.
    return (
        texts.sortWithinPartitions("doc_id", "version")
        .mapInArrow(parse_batches, "bucket long, phrases binary")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_phrases, _SHARED_PHRASE_SCHEMA)
    )


class _PhraseParser:
    """Splits texts of at least ``length`` bytes into phrases using a rolling hash."""

    def __init__(self, length: int):
        self.length = length
        self.choices = count_anchor_offsets(length)
        max_bytes = 2 * _CHUNK_BYTES + length
        self.byte_hashes = np.random.PCG64(0).random_raw(256)
        self.powers = np.cumprod(np.full(max_bytes, _HASH_BASE, np.uint64))
        self.inverses = np.cumprod(
            np.full(max_bytes, pow(_HASH_BASE, -1, 2**64), np.uint64)
        )

    def phrases(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return all phrases in a batch. Long texts are chunked with ``length - 1`` overlap."""
        positions, chunks = [], []
        for doc_id, version, data in zip(*batch.to_pydict().values()):
            for start in range(0, len(data) - self.length + 1, _CHUNK_BYTES):
                positions.append((doc_id, version, start))
                chunks.append(data[start : start + _CHUNK_BYTES + self.length - 1])
        groups = chunk_slices([len(chunk) + 1 for chunk in chunks], _CHUNK_BYTES)
        return np.concatenate(
            [
                self._cut(PackedTexts(chunks[group]), positions[group])
                for group in groups
            ]
        )

    def _cut(
        self, packed: PackedTexts, positions: list[tuple[int, int, int]]
    ) -> np.ndarray:
        size = len(packed.units)
        anchor_length = self.length - self.choices + 1
        prefix_sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            self.byte_hashes.take(packed.units) * self.powers[:size],
            out=prefix_sums[1:],
        )
        hashes = (
            prefix_sums[anchor_length:] - prefix_sums[:-anchor_length]
        ) * self.inverses[: size - anchor_length + 1]

        minimizers = hashes & ~_LOW_32_BITS_MASK | np.arange(
            len(hashes), dtype=np.uint64
        )
        for level in range(self.choices.bit_length() - 1):
            minimizers = np.minimum(
                minimizers[: -(1 << level)], minimizers[1 << level :]
            )
        anchor_offsets = np.full(size, -1)
        anchor_offsets[: len(minimizers)] = minimizers & _LOW_32_BITS_MASK
        tail_lengths = np.full(len(positions), self.length)
        anchor_offsets[
            concat_ranges(packed.bounds[1:] - tail_lengths, tail_lengths)
        ] = -1

        boundaries = np.flatnonzero(change_mask(anchor_offsets))
        has_anchor = anchor_offsets[boundaries[:-1]] >= 0
        starts = boundaries[:-1][has_anchor]
        window_counts = np.diff(boundaries)[has_anchor]
        chunk_indices = packed.owners(starts)
        ends = starts + window_counts + self.length - 1
        phrases = np.zeros(len(starts), _PHRASE_DTYPE)
        for name, values in zip(POSITION_COLUMNS, np.array(positions).T):
            phrases[name] = values[chunk_indices]
        phrases["start"] += starts - packed.bounds[chunk_indices]
        phrases["windows"], phrases["lead"] = (
            window_counts,
            anchor_offsets[starts] - starts,
        )
        phrases["anchor"] = hashes[anchor_offsets[starts]]
        phrases["digest"] = (prefix_sums[ends] - prefix_sums[starts]) * self.inverses[
            starts
        ]
        return phrases


def _flag_duplicate_phrases(phrases: np.ndarray) -> np.ndarray:
    """Flag duplicates (``copy``) and anchors shared by different phrases (``contested``) in place.

    Returns the indices of all phrases except the first for each anchor.
    """
    shared_indices = np.flatnonzero(pd.Index(phrases["anchor"]).duplicated(keep=False))
    sort_keys = [
        phrases[name][shared_indices]
        for name in reversed(["anchor", "digest", *POSITION_COLUMNS])
    ]
    order = shared_indices[np.lexsort(sort_keys)]
    ordered = phrases.take(order)
    is_new_anchor = change_mask(ordered["anchor"])
    is_new_phrase = is_new_anchor | change_mask(ordered["digest"])

    first_indices = np.flatnonzero(is_new_phrase)[np.cumsum(is_new_phrase) - 1]
    phrases["copy"][order] |= (
        ordered[POSITION_COLUMNS] != ordered.take(first_indices)[POSITION_COLUMNS]
    )
    anchor_groups = np.cumsum(is_new_anchor) - 1
    conflict_counts = np.bincount(
        anchor_groups, ordered["contested"] | (is_new_phrase & ~is_new_anchor)
    )
    phrases["contested"][order] = conflict_counts[anchor_groups] > 0
    return order[~is_new_anchor]


def _partition_phrases(phrases: np.ndarray, num_buckets: int) -> pa.RecordBatch:
    """Pack a batch's phrases by bucket, hash-partitioning only one per anchor to avoid skew.

    The remaining phrases are already flagged as copies or contested, so any bucket will do.
    """
    resolved_indices = np.sort(_flag_duplicate_phrases(phrases))
    bucket = (phrases["anchor"] >> 8) % num_buckets
    bucket[resolved_indices] = (
        TaskContext.get().partitionId() + np.arange(len(resolved_indices)) // 256
    ) % num_buckets
    order = np.argsort(bucket, kind="stable")
    bucket_starts = np.flatnonzero(change_mask(bucket[order]))
    packed = slices(phrases.take(order), np.append(bucket_starts, len(order))).cast(
        pa.binary()
    )
    return pa.record_batch({"bucket": bucket[order[bucket_starts]], "phrases": packed})


def _filter_shared_phrases(bucket: pa.Table) -> pa.Table:
    phrases = np.frombuffer(
        bytearray().join(bucket["phrases"].to_pylist()), _PHRASE_DTYPE
    )
    _flag_duplicate_phrases(phrases)
    shared = phrases[phrases["copy"] | phrases["contested"]]
    columns = {
        name: shared[name].copy()
        for name in [*POSITION_COLUMNS, "windows", "lead", "copy", "anchor"]
    }
    return pa.table(
        columns | {"anchor": pa.array(columns["anchor"], mask=columns["copy"])}
    )
