import os
import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lodgemart.llm import repeats
from lodgemart.llm.queries import repeated_passages
from lodgemart.llm.repeats import remove_repeats
from lodgemart.llm.run_index import RunIndex
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

BYTE_STRINGS = st.lists(
    st.text("ab\0", max_size=25).map(str.encode), min_size=1, max_size=6
)


def deduplicate_by_brute_force(texts, length):
    """Return each text's retained bytes and removed spans by tracking every window seen so far."""
    seen_windows, results = set(), []
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = np.zeros(len(data) + 1, bool)
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen_windows:
                duplicate_mask[start : start + length] = True
            seen_windows.add(window)
        boundaries = np.flatnonzero(np.diff(duplicate_mask, prepend=False)).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask[:-1]].tobytes()
        results.append((retained_bytes, list(zip(boundaries[::2], boundaries[1::2]))))
    return results


def assert_matches_brute_force(spark, texts, length, **options):
    rows_by_id = collect_by_id(
        remove_repeats(make_documents(spark, texts), length, **options)
    )
    results = [
        (bytes(row.kept), list(map(tuple, row.removed)))
        for _, row in sorted(rows_by_id.items())
    ]
    assert results == deduplicate_by_brute_force(texts, length)


def generate_texts_with_repeats(seed, count):
    """Generate texts from random words, substrings of earlier texts and short repeated patterns."""
    rng = random.Random(seed)
    texts = [generate_text(rng, 80)]
    while len(texts) < count:
        source_text = rng.choice(texts)
        start = rng.randrange(len(source_text))
        parts = [
            generate_text(rng, rng.randint(1, 40)),
            source_text[start : start + rng.choice([30, 99, 100, 101, 250])],
            rng.choice(["é", "ab", "水 x", "z"]) * rng.randint(1, 90),
        ]
        texts.append(
            source_text
            if rng.random() < 0.1
            else "".join(rng.sample(parts, rng.randint(1, 3)))
        )
    return texts


@settings(deadline=None)
@given(BYTE_STRINGS)
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    expected = [
        max(
            len(os.path.commonprefix([suffix, other]))
            for other in [b"", *other_suffixes]
        )
        for i, suffix in enumerate(suffixes)
        for other_suffixes in [suffixes[:i] + suffixes[i + 1 :]]
    ]
    assert RunIndex(strings).matching_statistics().length.tolist() == expected


def test_duplicate_texts_add_few_runs_to_index():
    text = generate_text(random.Random(1), 200).encode()
    assert (
        len(RunIndex([text] * 50).first_rows) <= len(RunIndex([text]).first_rows) + 50
    )


@pytest.mark.parametrize("length", [1, 7, 30, 100])
def test_remove_repeats_matches_brute_force(spark, no_broadcast, length):
    assert_matches_brute_force(spark, generate_texts_with_repeats(length, 150), length)


def test_shard_size_is_bounded_when_all_documents_share_a_passage(
    spark, no_broadcast, monkeypatch
):
    original_mark_shard = repeats._mark_shard

    def mark_shard_with_size_check(shard, length):
        if len(shard) > 200:
            raise ValueError(f"A shard has {len(shard)} phrases")
        return original_mark_shard(shard, length)

    monkeypatch.setattr(repeats, "_mark_shard", mark_shard_with_size_check)
    rng = random.Random(2)
    passage = generate_text(rng, 30)
    line = generate_text(rng, 14)
    texts = [
        f"{generate_text(rng, 12)} {passage} {generate_text(rng, 12)} {line} {generate_text(rng, 9)}"
        for _ in range(400)
    ]
    assert_matches_brute_force(spark, texts, 100, shard_phrases=20)


def test_very_long_texts_are_not_truncated(spark):
    long_text = generate_text(random.Random(3), 40_000)
    assert_matches_brute_force(
        spark,
        [
            long_text + long_text[65_400:65_700],
            "a" * 200_000,
            long_text[-150:],
            long_text[:99],
        ],
        100,
    )


def test_handles_nulls_empty_text_and_duplicate_ids(spark):
    text, other_text = (generate_text(random.Random(seed), 40) for seed in (4, 5))
    rows = [(None, text), (1, text), (1, text), (2, text), (3, None), (4, "")]
    rows += [(5, other_text + "!"), (5, other_text + "?")]
    retained_by_id = {}
    for row in remove_repeats(table(spark, rows)).collect():
        retained_by_id.setdefault(row.doc_id, []).append(bytes(row.kept).decode())
    assert sorted(map(len, retained_by_id.pop(5))) == [1, len(other_text) + 1]
    assert retained_by_id == {None: [text], 1: [text, text], 2: [""], 3: [""], 4: [""]}


def test_identical_rows_are_not_deduplicated_against_each_other(spark, no_broadcast):
    texts = generate_texts_with_repeats(6, 60)
    ids = [*range(60), *range(0, 60, 2), *[0] * 500]
    expected = deduplicate_by_brute_force(texts, 100)
    output_rows = remove_repeats(
        table(spark, [(doc_id, texts[doc_id]) for doc_id in ids])
    ).collect()
    results = [
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed)))
        for row in output_rows
    ]
    assert sorted(results) == [(doc_id, *expected[doc_id]) for doc_id in sorted(ids)]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    columns = ["version", "data", "start", "spans", "_marks", "_fields"]
    docs_df = with_conflicting_columns(
        make_documents(spark, ["x" * 150]), "kept", *columns
    )
    result_df = remove_repeats(docs_df)
    assert_columns_preserved(result_df, *columns)
    assert bytes(result_df.first().kept) == b"x"
    assert remove_repeats(docs_df.limit(0)).count() == 0


def test_repeated_passages_report_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    texts = dict(
        sorted(
            collect_by_id(
                spark.read.parquet(f"{source_dir}/documents.parquet"), "text"
            ).items()
        )
    )
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for (doc_id, text), (retained_bytes, spans) in zip(
            texts.items(), deduplicate_by_brute_force(texts.values(), 100)
        )
        for size in [len(text.encode())]
    ]
    assert (
        sorted(map(tuple, repeated_passages(spark, source_dir).collect())) == expected
    )
