import os
import random
from copy import copy
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lodgemart.llm.pieces import PieceVocabulary
from lodgemart.llm.queries import document_tokens
from lodgemart.llm.tokenization import DEFAULT_MODEL, Tokenizer
from lodgemart.llm.viterbi import segment_texts
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows

TEXT_FRAGMENTS = [
    " ",
    "    ",
    "\n",
    "\r",
    "the",
    "ing",
    "tion",
    "a",
    "e",
    "ll",
    "-",
    "--",
    "==",
    ".",
    "日本",
    "😀",
    "𓀀",
]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)
    )
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def pieces(library):
    return PieceVocabulary(library)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer()


@settings(deadline=None, max_examples=200)
@given(TEXTS)
def test_token_ids_match_sentencepiece(library, pieces, texts):
    actual = segment_texts([library.normalize(text) for text in texts], pieces)
    assert actual.to_pylist() == [library.encode(text) for text in texts]


def test_token_ids_match_sentencepiece_for_random_piece_sequences(library, pieces):
    rng = random.Random(1)
    texts = [
        library.decode(rng.choices(range(259, len(library)), k=4))
        for _ in range(20_000)
    ]
    assert segment_texts(
        library.normalize(texts), pieces
    ).to_pylist() == library.encode(texts)


def test_unigram_selects_highest_scoring_segmentation(library, pieces):
    unigram = copy(pieces)
    unigram.merges = unigram.byte_ids = None
    random_scores = np.random.default_rng(2).uniform(-12, -2, len(pieces.scores))
    unigram.scores = np.where(np.isfinite(pieces.scores), random_scores, pieces.scores)

    @cache
    def find_best_path(text):
        splits = (
            (library.piece_to_id(text[:size]), text[size:])
            for size in range(1, len(text) + 1)
        )
        paths = [
            [head, *find_best_path(rest)]
            for head, rest in splits
            if head != library.unk_id()
        ]
        return max(paths, key=lambda path: unigram.scores[path].sum(), default=[])

    texts = library.normalize(
        ["unbelievable internationalisation", generate_text(random.Random(3), 12)]
    )
    assert segment_texts(texts, unigram).to_pylist() == list(map(find_best_path, texts))
    unk_id = library.unk_id()
    letter_id = library.piece_to_id("a")
    assert segment_texts(["𓀀𓀁a𓀀", "𓀀"], unigram).to_pylist() == [
        [unk_id, letter_id, unk_id],
        [unk_id],
    ]


def test_unigram_token_ids_match_sentencepiece(library):
    proto = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    # Reuse the vocabulary with synthetic scores.
    proto.trainer_spec.model_type, rng = proto.trainer_spec.UNIGRAM, random.Random(5)
    for piece in proto.pieces:
        piece.score = rng.uniform(-12, -2)
    unigram = SentencePieceProcessor(model_proto=proto.SerializeToString())
    texts = [
        "An unbelievably long 𓀀 sentence\nabout 日本.",
        *(generate_text(rng, 9) for _ in range(200)),
    ]
    actual = segment_texts(unigram.normalize(texts), PieceVocabulary(unigram))
    assert actual.to_pylist() == unigram.encode(texts)


def test_verify_detects_round_trip_mismatch(spark, tokenizer):
    verified_df = tokenizer.encode(
        make_documents(spark, [None, "", "a b", "a▁b"]), verify=True
    )
    assert collect_by_id(verified_df, "round_trip") == {
        0: True,
        1: True,
        2: True,
        3: False,
    }


def test_round_trip_preserves_edge_case_rows(spark, library, tokenizer):
    texts = [
        None,
        "",
        " ",
        "  two\n\tlines <s> \0",
        "𓀀",
        "𓀀",
        "a" * 20_000,
        generate_text(random.Random(4), 600_000),
    ]
    docs = with_conflicting_columns(
        table(spark, [(None, text) for text in texts]), "token_ids", "_fields"
    )
    decoded_df = tokenizer.decode(tokenizer.encode(docs), into="decoded")
    expected = [
        (text, None if text is None else library.encode(text), text) for text in texts
    ]
    assert_rows(decoded_df.select("text", "token_ids", "decoded"), expected)
    assert_columns_preserved(tokenizer.encode(docs.filter("text = ''")), "_fields")
    assert tokenizer.decode(tokenizer.encode(docs.limit(0))).count() == 0


def test_decode_matches_sentencepiece_and_skips_invalid_ids(spark, library, tokenizer):
    id_lists = [[1, 261, 2], [0, 261], [258, 198, 261], [35, 261], [259, 261], [2]]
    df = table(
        spark,
        [(ids,) for ids in [*id_lists, [None, -1, 261, 10**6]]],
        "token_ids array<int>",
    )
    assert_rows(
        tokenizer.decode(df).select("text"), [*zip(library.decode(id_lists)), ("t",)]
    )


def test_document_tokens_on_sample_data(spark, library, sample_source):
    texts = collect_by_id(
        spark.read.parquet(f"{sample_source}/documents.parquet"), "text"
    )
    expected = [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in zip(texts, library.encode([*texts.values()]))
    ]
    assert_rows(document_tokens(spark, sample_source), expected)
