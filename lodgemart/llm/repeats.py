"""Remove duplicate substrings from a corpus using sharded run-length indexes.

1. ``phrases`` parses the texts into overlapping phrases. Equal windows fall in phrases with the
   same anchor, and only the first occurrence of each phrase needs to be indexed.
2. The distinct phrases are hash-partitioned into shards by anchor. A skewed anchor with too many
   phrases for one shard is split repeatedly on its surrounding bytes, which bounds the shard size.
3. Each shard builds a ``RunIndex``, streams its matching statistics and emits long matches as spans.
4. The spans are joined back to their documents, merged and removed from the text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.batches import runs, text_bytes, with_struct_fields
from lodgemart.llm.frames import releasing_shuffles, unique_column_name
from lodgemart.llm.phrases import (
    POSITION_COLUMNS,
    count_anchor_offsets,
    find_shared_phrases,
)
from lodgemart.llm.run_index import RunIndex
from lodgemart.operators.joins import lookup_join, get_shuffle_partitions
from lodgemart.operators.rows import union_all
from lodgemart.sinks.scratch import materialize, materialize_counting

_TEXT_KEY = ["doc_id", "version"]
_SPAN_COLUMNS = [*POSITION_COLUMNS, "end"]


def remove_repeats(
    docs: DataFrame, length: int = 100, shard_phrases: int = 2000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset in ``text``. Adds or replaces ``kept``, the
    remaining UTF-8 bytes (a removal may split a character), and ``removed``, the merged spans as
    ``start`` and exclusive ``end``. All other columns are preserved.
    ``shard_phrases`` controls the index size and does not affect the result.

    Null text is treated as empty. Rows with a null id keep their text and are excluded from
    matching. Rows with the same id and text count as one document, and each gets the result.
    Different texts with the same id are ordered by hash. Empty input returns no rows.
    """
    if length < 1 or shard_phrases < 1:
        raise ValueError("The length and shard_phrases must be positive")
    doc_id = F.col("doc_id").cast("long")
    version = F.hash(text_bytes())
    texts = docs.select(doc_id, version.alias("version"), text_bytes().alias("data"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("data") >= length))
    with releasing_shuffles(docs.sparkSession):
        spans = materialize(
            union_all(
                df.select(*_SPAN_COLUMNS) for df in _marks(texts, length, shard_phrases)
            )
            .groupBy(*_TEXT_KEY)
            .agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
        )

    temp_name = unique_column_name(docs, "_marks")
    match = F.col(temp_name)
    spans = spans.select(F.struct("*").alias(temp_name))
    joined = docs.join(
        spans, (match["doc_id"] == doc_id) & (match["version"] == version), "left"
    )
    remove_udf = F.arrow_udf(
        _remove_spans, "kept binary, removed array<struct<start: long, end: long>>"
    )
    return with_struct_fields(
        joined, remove_udf.asNondeterministic()(text_bytes(), match["spans"])
    ).drop(temp_name)


def _marks(texts: DataFrame, length: int, shard_phrases: int) -> Iterator[DataFrame]:
    """Yield DataFrames of byte spans covering exactly each window's occurrences after its first."""
    phrases = materialize(find_shared_phrases(texts, length))
    phrases = phrases.withColumn(
        "end", F.col("start") + F.col("windows") + (length - 1)
    )
    yield phrases.filter("copy")

    segments, count = materialize_counting(
        _with_bytes(phrases.filter(~F.col("copy")), texts)
    )
    num_offsets = count_anchor_offsets(length)
    bounded_dfs = []
    while num_offsets > 1:
        anchor_counts = segments.groupBy("anchor").count()
        skewed, num_skewed = materialize_counting(
            anchor_counts.filter(F.col("count") > shard_phrases)
        )
        if not num_skewed:
            break
        bounded_dfs.append(lookup_join(segments, skewed, ["anchor"], "anti"))
        num_offsets //= 4
        splits = _split_by_anchor_offset(
            lookup_join(segments, skewed, ["anchor"], "semi"), num_offsets, length
        )
        splits, num_distinct = materialize_counting(
            _flag_duplicates(splits), ~F.col("copy")
        )
        yield splits.filter("copy").withColumn("end", F.col("start") + F.length("data"))
        segments = splits.filter(~F.col("copy")).drop("copy")
        count = count + num_distinct

    num_shards = max(get_shuffle_partitions(texts.sparkSession), count // shard_phrases)
    yield (
        union_all([*bounded_dfs, segments])
        .select(
            F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).alias("shard"),
            *POSITION_COLUMNS,
            "data",
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _mark_shard(shard, length),
            "doc_id long, version int, start int, end int",
        )
    )


def _with_bytes(phrases: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate phrases and add their ``data``. A duplicate row would match itself in the index."""
    phrase_set = F.collect_set(F.struct("start", "end", "lead", "anchor")).alias(
        "wanted"
    )
    return (
        texts.dropDuplicates(_TEXT_KEY)
        .join(phrases.groupBy(*_TEXT_KEY).agg(phrase_set), _TEXT_KEY)
        .select(*_TEXT_KEY, F.inline(F.transform("wanted", _phrase_with_bytes)))
        .drop("end")
    )


def _phrase_with_bytes(phrase: Column) -> Column:
    return phrase.withField(
        "data", _slice_bytes(phrase["start"], phrase["end"] - phrase["start"])
    )


def _slice_bytes(start: Column, size: Column | int) -> Column:
    return F.substring("data", start + 1, size)


def _split_by_anchor_offset(
    segments: DataFrame, bucket_size: int, length: int
) -> DataFrame:
    """Bucket each segment's windows by anchor offset, with ``bucket_size`` offsets per bucket.

    The windows in a bucket overlap beyond the anchor, and that overlap becomes the new anchor.
    With one offset per bucket the anchor is the whole window, so only identical windows share it.
    """
    lead = F.col("lead").cast("int")
    last_window = F.length("data") - length
    buckets = F.sequence(
        ((lead - last_window) / bucket_size).cast("int"),
        (lead / bucket_size).cast("int"),
    )
    overlap_start = lead - F.col("part") * bucket_size
    first = F.greatest(overlap_start - (bucket_size - 1), F.lit(0))
    last = F.least(overlap_start, last_window)
    return segments.withColumn("part", F.explode(buckets)).select(
        *_TEXT_KEY,
        (F.col("start") + first).alias("start"),
        (lead - first).alias("lead"),
        F.xxhash64("part", _slice_bytes(overlap_start, length - bucket_size + 1)).alias(
            "anchor"
        ),
        _slice_bytes(first, last - first + length).alias("data"),
    )


def _flag_duplicates(segments: DataFrame) -> DataFrame:
    earliest = segments.groupBy("data").agg(
        F.min(F.struct(*POSITION_COLUMNS)).alias("earliest")
    )
    is_duplicate = F.struct(*POSITION_COLUMNS) > F.col("earliest")
    return (
        lookup_join(segments, earliest, ["data"])
        .withColumn("copy", is_duplicate)
        .drop("earliest")
    )


def _mark_shard(shard: pa.Table, length: int) -> pa.Table:
    shard = shard.sort_by([(name, "ascending") for name in POSITION_COLUMNS])
    index = RunIndex(shard["data"].to_pylist())
    starts, ends = runs(index.later_occurrences(length))
    row_indices = np.searchsorted(index.bounds, starts, "right") - 1
    shift = shard["start"].to_numpy()[row_indices] - index.bounds[row_indices]
    return (
        shard.select(_TEXT_KEY)
        .take(row_indices)
        .append_column("start", pa.array(starts + shift, pa.int32()))
        .append_column("end", pa.array(ends + shift + length - 1, pa.int32()))
    )


def _remove_spans(texts: pa.Array, marks: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    bounds = marks.offsets.to_pylist()
    all_starts, all_ends = (
        marks.values.field(name).to_numpy() for name in ("start", "end")
    )
    cleaned = texts.to_pylist()
    removed = [[]] * len(texts)
    for row in np.flatnonzero(np.diff(bounds)):
        row_slice = slice(bounds[row], bounds[row + 1])
        starts, max_ends = all_starts[row_slice], np.maximum.accumulate(
            all_ends[row_slice]
        )
        gaps = starts[1:] > max_ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            max_ends[np.append(gaps, True)].tolist(),
        )
        removed[row] = list(zip(starts, ends))
        cleaned[row] = b"".join(
            cleaned[row][start:end] for start, end in zip([0, *ends], [*starts, None])
        )
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    columns = [pa.array(cleaned, pa.binary()), pa.array(removed, spans_type)]
    return pa.StructArray.from_arrays(columns, ["kept", "removed"])
