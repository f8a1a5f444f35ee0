import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from lodgemart.llm.queries import near_duplicate_groups
from lodgemart.llm.simhash import (
    drop_near_duplicates,
    simhash_groups,
    build_tile_pairs,
    with_fingerprints,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_components(fingerprints: dict, radius):
    groups = {doc_id: {doc_id} for doc_id in fingerprints}
    for (a, fingerprint_a), (b, fingerprint_b) in combinations(fingerprints.items(), 2):
        if (fingerprint_a ^ fingerprint_b).bit_count() <= radius:
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return {doc_id: min(group) for doc_id, group in groups.items()}


def generate_near_duplicates(seed):
    """Generate shuffled chains of texts that differ by one word per step, plus exact duplicates."""
    rng, texts = random.Random(seed), []
    for chain_length in [1] * 60 + [3] * 10 + [60]:
        words = generate_text(rng, 200).split()
        for _ in range(chain_length):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    return rng.sample(texts + [texts[-1]] * 75, len(texts) + 75)


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "a b c",
        "a\x0bb\r\nc  d",
        "É é\xa0x 水 \x1c y z",
    ]
    texts += ["ha " * 50, generate_text(random.Random(1), 120_000)]
    actual = collect_by_id(
        with_fingerprints(make_documents(spark, texts)), "fingerprint"
    )
    assert [actual[i] % 2**64 for i in range(len(texts))] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize(
    "options",
    [
        {"radius": 3},
        {"radius": 3, "tile": 3, "key_blocks": 2},
        {"radius": 6, "tile": 5},
    ],
)
def test_groups_match_brute_force(spark, no_broadcast, options):
    texts = generate_near_duplicates(2)
    expected = find_components(
        dict(enumerate(map(fingerprint, texts))), options["radius"]
    )
    assert len(set(expected.values())) < len(set(map(fingerprint, texts)))
    assert (
        collect_by_id(
            simhash_groups(make_documents(spark, texts), **options), "component_id"
        )
        == expected
    )


def test_tile_pairs_are_pruned_by_popcount(spark):
    cell_df = table(
        spark,
        [(0, 2**popcount - 1) for popcount in (1, 4, 5, 9)],
        "cell long, fingerprint long",
    )
    pairs = {
        (left[0].bit_count(), right[0].bit_count())
        for left, right in build_tile_pairs(cell_df, 3, 1).collect()
    }
    assert pairs == {(1, 1), (1, 4), (4, 4), (4, 5), (5, 5), (9, 9)}


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (7, None),
        (5, ""),
        (None, " "),
        (2, "a b"),
        (2, "a b"),
        (3, "A  b"),
        (None, "lone"),
    ]
    docs = table(spark, rows)
    expected = [
        (7, 5, False),
        (5, 5, True),
        (None, 5, False),
        (2, 2, True),
        (2, 2, True),
    ]
    expected += [(3, 2, False), (None, None, True)]
    assert_rows(
        simhash_groups(docs).select("doc_id", "component_id", "leads"), expected
    )
    assert_rows(drop_near_duplicates(docs), [(5, ""), (2, "a b"), (None, "lone")])


def test_preserves_extra_columns_and_handles_empty_input(spark):
    column_names = ["fingerprint", "component_id", "leads", "text_hash", "_key"]
    docs = with_conflicting_columns(make_documents(spark, ["a", "a"]), *column_names)
    assert_columns_preserved(drop_near_duplicates(docs), *column_names)
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicate_groups_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.001")
    texts = collect_by_id(spark.read.parquet(f"{source_dir}/documents.parquet"), "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group)
        for doc_id, group in find_components(fingerprints, 3).items()
    ]
    assert_rows(near_duplicate_groups(spark, source_dir), expected)
