"""All insults and conversations in this file are synthetic test data."""

import random
from functools import cache
from zlib import crc32

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lodgemart.llm.batches import PackedTexts
from lodgemart.llm.lexicon import Lexicon, max_edit_distance
from lodgemart.llm.queries import TOXICITY_THRESHOLD, document_toxicity
from lodgemart.llm.toxicity import (
    PRIOR_WEIGHTS,
    ToxicityModel,
    context_scores,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

TERMS = ["abca", "abcab", "abcabcaab", "baacb", "baacb*", "ccb*", "ccbaa"]
LEXICON = Lexicon(TERMS)
LONG_STEM_LEXICON = Lexicon(["abcbca*"])


@cache
def distance(a, b):
    if not a or not b:
        return len(a + b)
    costs = [
        distance(a[1:], b) + 1,
        distance(a, b[1:]) + 1,
        distance(a[1:], b[1:]) + (a[0] != b[0]),
    ]
    if len(a) > 1 and a[:2] == b[1::-1]:
        costs.append(distance(a[2:], b[2:]) + 1)
    return min(costs)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("abcx", min_size=1, max_size=11), max_size=30))
def test_automaton_matches_brute_force_edit_distance(words):
    def count_edits(word, term):
        return (
            9 * (not word[:-1].startswith(term[:-1]))
            if "*" in term
            else distance(word, term)
        )

    text = " ".join(words)
    candidates = [
        (
            word,
            [e for t in TERMS if (e := count_edits(word, t)) <= max_edit_distance(t)],
        )
        for word in words
    ]
    starts, ends, edit_counts, _ = LEXICON.find(PackedTexts([text.upper()]).units)
    hits = [
        (text[start:end], min_edits)
        for start, end, min_edits in zip(starts, ends, edit_counts)
    ]
    assert hits == [
        (word, min(distances)) for word, distances in candidates if distances
    ]


def test_lexicon_rejects_multi_word_terms():
    with pytest.raises(ValueError, match="single word"):
        Lexicon(["two words"])


def test_flags_misspelled_abuse_but_not_quotations_or_similar_words(spark):
    abusive = [
        "What an IDIOT.",
        "such a m0ron",
        "so st*pid",
        "stpuid and patheetic",
        "you looser",
    ]
    abusive += [
        'He said "no" and he\'s a moron, "sorry".',
        "I said you idiot",
        "**scum**",
    ]
    harmless = [
        'They wrote "what an idiot" on the wall.',
        "She called him stupid.",
        "> you moron",
    ]
    harmless += ["Come closer.", "A scrum and an idiom.", "On dit « quel idiot » ici."]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, abusive + harmless), ToxicityModel()),
        "score",
    )
    assert [
        text
        for i, text in enumerate(abusive + harmless)
        if scores[i] >= TOXICITY_THRESHOLD
    ] == abusive


def test_detects_heavily_obfuscated_terms_with_correct_offsets(spark):
    obfuscations = {
        "1d10t": "idiot",
        "a$$hole": "asshole",
        "$tup1d": "stupid",
        "5cum": "scum",
        "STUUuupiiid": "stupid",
        "dumbassssss": "dumbass",
        "ídíót": "idiot",
        "ｌｏｓｅｒ": "loser",
        "m\N{CYRILLIC SMALL LETTER O}ron": "moron",
        "id\N{ZERO WIDTH JOINER}io\N{SOFT HYPHEN}t": "idiot",
        "m.o.r.o.n": "moron",
        "l 0 s e r": "loser",
    }
    texts = [f"😀 the {word}! Yes" for word in obfuscations]
    results = collect_by_id(
        score_toxicity(make_documents(spark, texts), ToxicityModel())
    )
    for i, (word, term) in enumerate(obfuscations.items()):
        expected = (6, 6 + len(word), word.lower(), term, "disguised")
        assert [hit[:5] for hit in results[i].hits] == [expected]
        assert results[i].score >= TOXICITY_THRESHOLD


def test_untrained_model_does_not_flag_ordinary_words_numbers_or_codes(spark):
    texts = [
        "We were discussing the moon, and how you lose sight of it.",
        "Lower your pitch, said the apathetic witch.",
        "Order 10107 has the key 1d10-b17c-d107 and costs 455.",
        "Losee and Loder met Motch in Oron. " * 50,
        "s.c",
        "u.m",
    ]
    model = ToxicityModel([*ToxicityModel().terms, "ass"])
    docs = table(spark, list(enumerate(texts)), partitions=1).sortWithinPartitions(
        "doc_id"
    )
    assert drop_toxic(docs, model, TOXICITY_THRESHOLD).count() == len(texts)


@settings(deadline=None, max_examples=200)
@given(
    st.integers(0, 6),
    st.integers(0, 2),
    st.text("abcx", max_size=2),
    st.text("ax", max_size=3),
)
def test_long_stem_allows_one_edit(position, num_removed, inserted, suffix):
    word = "abcbca"[:position] + inserted + "abcbca"[position + num_removed :] + suffix
    min_edits = min(distance(word[:length], "abcbca") for length in range(len(word)))
    assert LONG_STEM_LEXICON.find(PackedTexts([word]).units)[2].tolist() == [
        min_edits
    ] * (min_edits <= 1)


def test_flags_obfuscated_stems_and_ambiguous_terms_and_scores_misspellings_lower(
    spark,
):
    # The stems and misspellings are synthetic.
    model = ToxicityModel(["achlich*", "zorx*"], frozenset({"trash", "garbage"}))
    obfuscations = {"tr4sh": "trash", "t.r.a.s.h": "trash"}
    misspellings = {"garbgae": "garbage", "z0rxen": "zorxen"}
    misspellings |= dict.fromkeys(["achlcihen", "achichen", "4chl1chen"], "achlichen")
    docs = make_documents(
        spark,
        [*obfuscations, *misspellings, *misspellings.values(), "trash", "a crash"],
    )
    scores = {row.text: row.score for row in score_toxicity(docs, model).collect()}
    assert all(
        TOXICITY_THRESHOLD <= scores[word] == scores[exact]
        for word, exact in obfuscations.items()
    )
    assert all(
        TOXICITY_THRESHOLD <= scores[word] < scores[exact]
        for word, exact in misspellings.items()
    )
    assert scores["a crash"] < TOXICITY_THRESHOLD


def test_fuzzy_matches_count_when_term_density_is_the_only_signal(spark):
    # The stem and misspellings are synthetic.
    weights = PRIOR_WEIGHTS | {"ambiguous": 0.0, "suspect": 0.0, "density": 6.0}
    model = ToxicityModel(
        [], frozenset({"trash", "achlich*"}), weights=tuple(weights.values())
    )
    docs = make_documents(
        spark, ["tr4sh", "4chlichen", "achlcihen achichen", "a crash"]
    )
    assert list(collect_by_id(drop_toxic(docs, model, TOXICITY_THRESHOLD))) == [3]


def test_consecutive_misspelled_short_insults_each_increase_score(spark):
    # The misspellings are synthetic.
    texts = [
        f"idiet {generate_text(random.Random(1), 50)} luser",
        "idiet luser",
        "idiet luser moren",
    ]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, texts), ToxicityModel()), "score"
    )
    assert scores[0] < TOXICITY_THRESHOLD <= scores[1] < scores[2]


def test_mid_line_greater_than_sign_is_not_a_blockquote():
    texts = [f"3 > {'2' * length} idiot" for length in range(300)]
    assert {context_scores(text, len(text) - 5, len(text)) for text in texts} == {
        (0, 0)
    }


def test_training_learns_stems_and_harmless_words_without_overfitting_to_duplicates(
    spark,
):
    rng = random.Random(1)
    duplicated_text = generate_text(rng, 150)
    toxic = [
        f"{generate_text(rng, 40)} zorx{generate_text(rng, 1)} zorx{generate_text(rng, 9)}"
        for _ in range(30)
    ]
    toxic += [f"{duplicated_text} idiot {generate_text(rng, 3)}" for _ in range(150)]
    clean = [f"{generate_text(rng, 60)} {'looser' * (i % 9 == 0)}" for i in range(300)]
    labels = [(i, int(i < len(toxic))) for i in range(len(toxic + clean))]
    model = train_toxicity(
        make_documents(spark, toxic + clean),
        table(spark, labels, "doc_id long, toxic int"),
    )
    unseen = [
        "ba zorxqq de",
        "a moron",
        "a looser knot",
        duplicated_text,
        generate_text(rng, 3000),
    ]
    scores = collect_by_id(
        score_toxicity(make_documents(spark, unseen), model), "score"
    )
    assert [scores[i] >= TOXICITY_THRESHOLD for i in range(5)] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "idiot"),
        (3, "😀 idiot"),
        (3, "😀 idiot"),
        (4, "ba " * 400_000 + "idiot"),
    ]
    docs = with_conflicting_columns(
        table(spark, rows), "score", "Hits", "label", "_score"
    )
    labels = table(
        spark, [(1, 0), (2, None), (None, 1), (3, 1), (3, 0)], "doc_id long, toxic int"
    )
    model = train_toxicity(docs, labels)
    results = score_toxicity(docs, model).collect()
    assert sorted(hit.start for row in results for hit in row.hits) == [
        0,
        2,
        2,
        1_200_000,
    ]
    assert all(0 < row.score < 1 for row in results)
    filtered_df = drop_toxic(docs, model, TOXICITY_THRESHOLD)
    assert filtered_df.columns == docs.columns and sorted(
        collect_by_id(filtered_df)
    ) == [1, 2]
    assert_columns_preserved(filtered_df, "score", "Hits", "label", "_score")


def test_training_on_empty_input_keeps_prior_weights(spark):
    docs = make_documents(spark, [])
    model = train_toxicity(docs, table(spark, [], "doc_id long, toxic int"))
    assert (
        model.weights == ToxicityModel().weights
        and score_toxicity(docs, model).count() == 0
    )


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    source_dir = str(data_dir / "sf0.1")
    scored_df = document_toxicity(spark, source_dir).join(
        spark.read.parquet(f"{source_dir}/labels.parquet"), "doc_id"
    )
    held_out = scored_df.where(F.col("held_out")).toPandas()
    assert {crc32(str(doc_id).encode()) % 4 for doc_id in held_out.doc_id} == {2}
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
