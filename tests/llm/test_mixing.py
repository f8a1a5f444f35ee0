import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from lodgemart.llm.mixing import mix_sources
from lodgemart.llm.queries import MIX_CONFIG, source_mix
from tests.llm.corpus import assert_columns_preserved, table, with_conflicting_columns
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(source_sizes: dict) -> dict:
    """Compute the ``MIX_CONFIG`` targets by capping sources and redistributing the excess."""
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        budget_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(uncapped_weights.values())
        newly_capped = {
            source: 2 * source_sizes[source]
            for source in uncapped_weights
            if budget_per_weight * uncapped_weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: budget_per_weight * weight
                for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def assert_matches_recipe(usage):
    source_sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in usage:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(source_sizes)
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source]
        for source in source_sizes
    )
    assert (
        0
        <= 1.5 * source_sizes.total() - sampled_sizes.total()
        <= max(max_doc_sizes.values())
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    sources = rng.choices(["B", "a", "hot", "", "é", None], [1, 4, 20, 2, 8, 3], k=900)
    return [
        (doc_id, source, "w\t" * rng.randint(0, 30))
        for doc_id, source in enumerate(sources)
    ]


def test_sources_reach_targets_regardless_of_partitioning(
    spark, rows, no_broadcast, many_partitions
):
    usage = (
        mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), **MIX_CONFIG)
        .usage()
        .collect()
    )
    assert {row.doc_id: row.size for row in usage} == {
        doc_id: text.count("w") for doc_id, _, text in rows
    }
    assert_matches_recipe(usage)
    assert_rows(
        mix_sources(
            table(spark, rows[::-1], DOCUMENTS_SCHEMA, 7), **MIX_CONFIG
        ).usage(),
        usage,
    )


def test_interleaves_sources_in_target_proportions(spark):
    docs_df = table(
        spark,
        [(doc_id, "abc"[doc_id % 3], "one two") for doc_id in range(600)],
        DOCUMENTS_SCHEMA,
    )
    mix = mix_sources(docs_df, {"a": 3, "b": 1}, budget=0.4)
    mixed_rows = mix.documents("turn").orderBy("turn").collect()
    assert [row.turn for row in mixed_rows] == list(range(1, 241))
    assert "".join(row.source for row in mixed_rows) == "aaab" * 60
    sampled_ids = [row.doc_id for row in mixed_rows if row.source == "a"]
    assert len(set(sampled_ids)) == len(sampled_ids) and sampled_ids != sorted(
        sampled_ids
    )


def test_each_output_file_preserves_mix_order(spark, tmp_path, no_broadcast):
    docs_df = table(
        spark,
        [(doc_id, "ab"[doc_id % 2], "one two") for doc_id in range(200)],
        DOCUMENTS_SCHEMA,
    )
    mix = mix_sources(docs_df, [1], budget=2, max_passes=2)
    ordered_ids = [
        row.doc_id for row in mix.documents("turn").orderBy("turn").collect()
    ]
    mix.documents().write.parquet(str(tmp_path / "mix"))
    ids_per_file = [
        pq.read_table(file)["doc_id"].to_pylist()
        for file in tmp_path.glob("mix/*.parquet")
    ]
    assert sum(map(len, ids_per_file)) == 400
    for ids in ids_per_file:
        remaining_ids = iter(ordered_ids)
        assert all(doc_id in remaining_ids for doc_id in ids)


def test_handles_null_empty_duplicate_and_very_long_documents(spark):
    rows = [
        (1, None, "a b"),
        (1, None, "a b"),
        (None, "s", "x " * 100_000),
        (2, "s", None),
        (3, "t", ""),
    ]
    mix = mix_sources(table(spark, rows, DOCUMENTS_SCHEMA), [1], budget=2, max_passes=2)
    expected = [(1, 2, 4, 8.0, 4, None)] * 2 + [
        (None, 100_000, 100_000, 200_000.0, 200_000, "s")
    ]
    assert_rows(
        mix.usage(),
        [*expected, (2, 0, 100_000, 200_000.0, 0, "s"), (3, 0, 0, 0.0, 0, "t")],
    )
    assert_rows(mix.documents(), rows[:3] * 2)


def test_preserves_extra_columns_and_handles_empty_input(spark):
    columns = ["size", "row", "key", "_key", "_position", "_salt", "target"]
    docs_df = with_conflicting_columns(
        table(spark, [(1, "s", "a")], DOCUMENTS_SCHEMA), *columns
    )
    assert_columns_preserved(mix_sources(docs_df, [1]).documents(), *columns)
    empty_mix = mix_sources(docs_df.limit(0), [1])
    assert empty_mix.usage().count() == empty_mix.documents().count() == 0


def test_preserves_extra_columns_when_duplicate_rows_are_salted(spark, no_broadcast):
    docs_df = with_conflicting_columns(
        table(spark, [(1, "s", "a")] * 50, DOCUMENTS_SCHEMA), "_salt"
    )
    assert_rows(
        mix_sources(docs_df, [1]).documents(), [(1, "s", "a", "_salt", "a.b")] * 50
    )


def test_source_mix_report_on_sample_data(spark, sample_source):
    usage = source_mix(spark, sample_source).collect()
    assert (
        len(usage) == spark.read.parquet(f"{sample_source}/documents.parquet").count()
    )
    assert_matches_recipe(usage)
