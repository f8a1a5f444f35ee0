import math
import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgemart.llm.bit_slices import SlicedBlock, slice_vectors
from lodgemart.llm.queries import nearest_embeddings
from lodgemart.llm.search import top_inner_products
from lodgemart.statements import statement_path
from tests.llm.corpus import table, with_conflicting_columns
from tests.support.compare import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def search_by_brute_force(candidates, queries, k):
    def quantized_inner_product(left, right):
        return sum(
            math.floor(256 * a) * math.floor(256 * b) for a, b in zip(left, right)
        )

    for query_id, query in queries:
        ranked = sorted(
            (-quantized_inner_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
            yield query_id, rank, vec_id, -negated_score


@settings(deadline=None)
@given(
    st.integers(0, 10**6), st.integers(1, 140), st.sampled_from([0, 1, 3, 200, 10**9])
)
def test_sliced_block_top_k_matches_matrix_product(seed, num_vectors, max_value):
    rng = np.random.default_rng(seed)
    weights, *vectors = rng.integers(-max_value, max_value + 1, (num_vectors + 1, 5))
    block = SlicedBlock(np.arange(num_vectors), *slice_vectors(np.array(vectors)))
    expected = sorted(
        (-int(vector @ weights), vec_id)
        for vec_id, vector in enumerate(vectors)
        if vec_id != 2
    )[:4]
    ids, scores = block.top(weights, 4, own_id=2)
    assert sorted(zip(-scores, ids)) == expected


@pytest.mark.parametrize("sizes", [{}, {"block_rows": 70, "block_queries": 4}])
def test_search_matches_brute_force_with_tied_scores(spark, no_broadcast, sizes):
    rng = random.Random(1)
    rows = [
        (vec_id, [rng.gauss(0, 1) if vec_id % 3 else 2.0 for _ in range(8)])
        for vec_id in range(300)
    ]
    result_df = top_inner_products(
        table(spark, rows, VECTORS_SCHEMA),
        table(spark, rows[::20], VECTORS_SCHEMA),
        **sizes,
    )
    assert_rows(result_df, search_by_brute_force(rows, rows[::20], 5))


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    valid_rows = [
        (1, [1.0, -0.001]),
        (2, [0.5]),
        (3, []),
        (4, [0.0, 0.0, 9e5]),
        (-5, [1.0, 1.0, 1.0]),
    ]
    invalid_rows = [
        (6, None),
        (7, [None, 1.0]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (10, [1e30]),
    ]
    vectors_df = table(
        spark,
        [*valid_rows, valid_rows[0], *invalid_rows, (None, [1.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(
        vectors_df, "vector", "block", "score", "rank", "_metadata"
    )
    assert_rows(
        top_inner_products(vectors_df, vectors_df, k=9),
        search_by_brute_force([*valid_rows, valid_rows[0]], valid_rows, 9),
    )


def test_ranking_is_exact_for_large_magnitude_queries_and_candidates(spark):
    rng = random.Random(2)
    scales = [1, 1, 1, 2e7, 1e12, 3e16] * 12
    rows = [
        (vec_id, [rng.uniform(-scale, scale) for _ in range(3)])
        for vec_id, scale in enumerate(scales)
    ]
    # These vectors' inner products are too close to distinguish in floating point.
    near_ties = [(100 + i, [3e16, -3e16, i % 7 / 256]) for i in range(12)]
    queries = [*rows[:12], (200, [1.0, 1.0, 1.0]), (201, [3e16, 3e16, 1.0]), (202, [])]
    for candidates in (rows + near_ties, rows[:4] + near_ties):
        result_df = top_inner_products(
            table(spark, candidates, VECTORS_SCHEMA),
            table(spark, queries, VECTORS_SCHEMA),
        )
        assert sorted(map(tuple, result_df.collect())) == [
            (*match_fields, score if -(2**63) <= score < 2**63 else None)
            for *match_fields, score in search_by_brute_force(candidates, queries, 5)
        ]


def test_empty_input_or_self_match_returns_no_rows(spark):
    single_row_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in [
        (single_row_df, single_row_df),
        (single_row_df.limit(0), single_row_df),
        (single_row_df, single_row_df.limit(0)),
    ]:
        assert top_inner_products(vectors_df, queries_df).count() == 0


def test_nearest_embeddings_report_matches_reference_sql(spark, sample_source):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_source}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(
            statement_path(nearest_embeddings).read_text()
        ).fetchall()
    assert_rows(nearest_embeddings(spark, sample_source), expected)
