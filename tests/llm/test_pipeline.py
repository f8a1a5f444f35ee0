"""Tests for the corpus pipeline. The toxic text and the credential are synthetic test data."""

import random

import corpus_pipeline
from lodgemart.llm.tokenization import Tokenizer
from lodgemart.sinks.scratch import materialize
from tests.llm.corpus import (
    assert_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = ["score", "hits", "fingerprint", "secrets", "size", "_key"]


def write_corpus(spark, corpus_dir, rows, labels):
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    long_text = generate_text(rng, 100_000)
    short_text = generate_text(rng, 30)
    rows = [
        (1, f"{long_text} idiot"),
        (2, long_text),
        (3, long_text.upper()),
        (4, "my password=made-up-value here"),
        (4, "my password=made-up-value here"),
        (5, None),
        (6, ""),
        (None, short_text),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [(*row, None, None, None) for row in rows], [(1, 1), (2, 0)]
    )
    deduplicated_rows = [rows[1], rows[3], rows[5], rows[7]]
    masked_rows = [rows[1], (4, "my [REDACTED] here"), rows[7]]
    expected_per_stage = [rows[1:], deduplicated_rows, [*masked_rows, rows[5]], None]

    docs_df = raw_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for (_, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_per_stage):
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == raw_df.dtypes
        if expected_rows:
            assert_rows(docs_df.select("doc_id", "text"), expected_rows)
    mixed_rows = docs_df.select("doc_id", "text", "n_chars").collect()
    assert set(map(tuple, mixed_rows)) == {
        (doc_id, text, len(text)) for doc_id, text in masked_rows
    }

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert_columns_preserved(tokens_df, *CONFLICTING_COLUMNS)
    assert_rows(
        Tokenizer().decode(tokens_df).select("doc_id", "text", "n_chars"), mixed_rows
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
