"""Exact top-k search by integer inner product, over blocks of a bit-sliced index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgemart.llm.bit_slices import SlicedBlock, slice_vectors
from lodgemart.operators.joins import get_shuffle_partitions
from lodgemart.sinks.scratch import materialize, materialize_counting

# The inner product of two vectors below this squared norm fits in 64 bits. Larger vectors are
# flagged as *wide*: they are indexed in separate blocks and scored with arbitrary-precision integers.
_MAX_SQUARED_NORM = 9e18


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    scale: int = 256,
    block_rows: int = 32_768,
    block_queries: int = 256,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Each component x is
    quantised to floor(``scale`` * x). Ties go to the smaller id, and rows with the query's id are
    excluded. Every query block is paired with every index block in a task of bounded size, so
    neither side is broadcast. The block sizes do not affect the result.

    Rows are skipped if the id, the vector or a component is null or not finite, or if a scaled
    component overflows 64 bits. An inner product that overflows 64 bits is ranked exactly but has a
    null ``score``. Shorter and empty vectors are zero-padded. Queries are deduplicated but
    candidates are not; different vectors with the same id are ranked separately.
    Empty input returns no rows.
    """
    if min(k, scale, block_rows, block_queries) < 1:
        raise ValueError("k, the scale and the block sizes must be positive")
    rows, row_count = materialize_counting(_quantise_vectors(vectors, scale))
    query_rows, query_count = materialize_counting(
        _quantise_vectors(queries, scale).distinct()
    )
    num_blocks = row_count // block_rows + 1
    num_batches = query_count // block_queries + 1

    # Salting with the file row index spreads duplicates across blocks and is stable on retries.
    index = materialize(
        rows.withColumn(
            "block", _hash_partition_id(num_blocks, "vec_id", "_metadata.row_index")
        )
        # Index vectors of very different dimensions separately to limit zero padding.
        .groupBy("block", "wide", F.length(F.bin(F.size("vector")))).applyInArrow(
            _index_block,
            "block long, wide boolean, ids binary, floors binary, slices binary",
        )
    )
    batches = query_rows.groupBy(
        _hash_partition_id(num_batches, "vec_id", "vector").alias("batch")
    ).agg(
        F.collect_list(
            F.struct("vec_id", F.xxhash64("vector"), "vector", "wide")
        ).alias("queries")
    )
    num_partitions = min(
        num_blocks * num_batches, get_shuffle_partitions(vectors.sparkSession)
    )
    join_key = (F.col("block") * num_batches + F.col("batch")).alias("meeting")
    index = index.withColumn("batch", _explode_partition_ids(num_batches))
    index = index.select(join_key, "wide", "ids", "floors", "slices")
    batches = batches.withColumn("block", _explode_partition_ids(num_blocks)).select(
        join_key, "queries"
    )

    rank_window = Window.partitionBy("query_id", "version").orderBy(
        F.desc("carry"), F.desc("score"), "vec_id"
    )
    return (
        index.repartition(num_partitions, "meeting")
        .join(batches.repartition(num_partitions, "meeting").hint("merge"), "meeting")
        .mapInArrow(
            lambda block_pairs: _search_blocks(block_pairs, k),
            "query_id long, version long, vec_id long, carry decimal(38,0), score long",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .withColumn("score", F.when(F.col("carry") == 0, F.col("score")))
        .select("query_id", "rank", "vec_id", "score")
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x**2)
    # The range check also rejects null and non-finite values.
    in_range = F.forall(
        components, lambda x: (x * scale >= -(2.0**63)) & (x * scale < 2.0**63)
    )
    vector = F.transform(components, lambda x: F.floor(x * scale))
    return (
        vectors.filter(F.col("vec_id").isNotNull() & in_range)
        .select(F.col("vec_id").cast("long"), vector.alias("vector"))
        .withColumn("wide", squared_norm >= _MAX_SQUARED_NORM)
    )


def _hash_partition_id(num_partitions: int, *columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(num_partitions))


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _index_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vector_lists = rows["vector"].combine_chunks()
    lengths = vector_lists.value_lengths().to_numpy()
    vectors = np.zeros((len(rows), max(lengths.max(), 1)), np.int64)
    vectors[np.arange(vectors.shape[1]) < lengths[:, None]] = (
        vector_lists.flatten().to_numpy()
    )
    floors, slices = slice_vectors(vectors)
    arrays = {"ids": rows["vec_id"].to_numpy(), "floors": floors, "slices": slices}
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {"block": rows["block"][:1], "wide": rows["wide"][:1], **serialized}
    )


def _search_blocks(
    block_pairs: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in block_pairs:
        for is_wide_block, ids, floors, slices, queries in zip(
            *batch.drop_columns("meeting").columns
        ):
            block = SlicedBlock(
                np.frombuffer(ids.as_py(), np.int64),
                np.frombuffer(floors.as_py(), np.int64),
                np.frombuffer(slices.as_py(), np.uint64),
            )
            query_ids, versions, vectors, wide_flags = queries.values.flatten()
            results = []
            for query_id, vector, is_wide_query in zip(query_ids, vectors, wide_flags):
                search = (
                    block.wide_top
                    if is_wide_block.as_py() or is_wide_query.as_py()
                    else block.top
                )
                results.append(search(vector.values.to_numpy(), k, query_id.as_py()))
            query_indices = np.repeat(
                np.arange(len(results)), [len(top_ids) for top_ids, _ in results]
            )
            top_ids, products = map(np.concatenate, zip(*results))
            yield pa.record_batch(
                [
                    query_ids.take(query_indices),
                    versions.take(query_indices),
                    top_ids,
                    *_carried(products),
                ],
                ["query_id", "version", "vec_id", "carry", "score"],
            )


def _carried(products: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Split each product into a carry, in units of 2 ** 64, and a signed 64-bit remainder."""
    exact = products.astype(object)
    carries = (exact + 2**63) >> 64
    return pa.array(carries, pa.decimal128(38)), pa.array(
        exact - (carries << 64), pa.int64()
    )
