"""Tests for secret detection and masking. All credentials in this file are fake."""

import math
import random
import re
from hashlib import sha256
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lodgemart.llm.queries import document_secrets
from lodgemart.llm.randomness import (
    ENCODINGS,
    randomness_statistics,
    fdr_threshold,
    written_p_value,
)
from lodgemart.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.corpus import (
    assert_columns_preserved,
    collect_by_id,
    make_documents,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_rows, evaluate
from tests.support.session import get_query_plan

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
HUMAN_WRITTEN_STRINGS = """
    getElementsByClassNameAndTagName AbstractSingletonProxyFactoryBean internationalization2024
    Donaudampfschifffahrtsgesellschaft src/main/java/org/example/Utf8Reader 12345678901234567890123
    MAX_RETRY_COUNT_FOR_HTTP2_STREAMS AAAAAAAAAAAAAAAAAAAAAAAAAAA1
    abcdefghijklmnopqrstuvwxyz0123456789
    release-2024-05-17-candidate3 Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1Ab1 XMLHttpRequestEventTarget
""".split()


def pattern_spans(text):
    matches = [
        (match.start(), priority, match.end(), kind)
        for priority, (kind, pattern, group, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(matches)]


def scan(spark, texts):
    secrets_by_id = collect_by_id(find_secrets(make_documents(spark, texts)), "secrets")
    return [list(map(tuple, secrets_by_id[doc_id])) for doc_id in range(len(texts))]


def key(rng, encoding, length):
    return "".join(rng.choices(ENCODINGS[encoding], k=length))


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(1)
    parts = [
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        ":",
        "=",
        " ",
        "'",
        '"',
        "\n",
        "😀",
        "é",
        "xyz",
    ]
    parts += ["AKIA", "ABCD1234", "0123456789ab", "token:", "secret = "]
    return ["".join(rng.choices(parts, k=40)) for _ in range(400)] + [
        "token:token:abcdef",
        "AKIA" + "1" * 24,
        "é token=" + "a" * 30 + " " + "f" * 24,
        "😀 token=abcdef " * 3000,
    ]


def test_pattern_detection_matches_python_regex(spark, jumbles):
    detected_spans = [
        [span for span in spans if span[2] != "random"]
        for spans in scan(spark, jumbles)
    ]
    assert detected_spans == list(map(pattern_spans, jumbles))


def test_masking_replaces_exactly_the_detected_spans(spark, jumbles):
    masked_by_id = collect_by_id(
        mask_secrets(make_documents(spark, jumbles), "#"), "text"
    )
    for doc_id, (text, spans) in enumerate(zip(jumbles, scan(spark, jumbles))):
        chars = list(text)
        for start, end, _ in spans:
            chars[start:end] = "#" * (end - start)
        assert masked_by_id[doc_id] == re.sub("#+", "#", "".join(chars))


def test_masking_preserves_non_secret_characters_in_very_long_text(spark):
    parts = ["é😀\r\n" * repeats for repeats in (0, 61, 64, 1_000_000, 1, 0)]
    masked_df = mask_secrets(make_documents(spark, ["token=abcdef".join(parts)]), "#")
    assert masked_df.first().text.split("#") == parts


def test_randomness_statistics_match_reference_formulas(spark):
    token = "9f86d081884c7d659a2feaa0"
    centered_values = [int(char, 16) - 7.5 for char in token]
    n = len(token)
    chi_squared = sum(
        (token.count(char) - n / 16) ** 2 / (n / 16) for char in ENCODINGS["hex"]
    )
    num_digits = sum(map(str.isdigit, token))
    expected = (
        (chi_squared - 15) / math.sqrt(30 * (n - 1) / n),
        (num_digits - 15) ** 2 / 15 + (n - num_digits - 9) ** 2 / 9,
        (2 * sum(a * b < 0 for a, b in pairwise(centered_values)) - (n - 1))
        / math.sqrt(n - 1),
        sum(a * b for a, b in pairwise(centered_values))
        / (255 / 12)
        / math.sqrt(n - 1),
    )
    hex_stats, unknown_encoding_stats = evaluate(
        spark, randomness_statistics(F.col("value")), [token, "a+b_c"]
    )
    assert (
        tuple(hex_stats) == pytest.approx(expected) and unknown_encoding_stats is None
    )


def test_detects_random_keys_and_ignores_human_written_tokens(spark):
    rng = random.Random(2)
    keys = [key(rng, encoding, 40) for encoding in ENCODINGS for _ in range(40)]
    detected_spans = scan(
        spark, [f"é {token} end" for token in keys + HUMAN_WRITTEN_STRINGS]
    )
    assert sum(
        any(span[:2] == (2, 42) for span in spans) for spans in detected_spans
    ) >= 0.97 * len(keys)
    assert not any(detected_spans[len(keys) :])


def test_detects_keys_in_url_paths_and_after_prefixes(spark):
    rng = random.Random(4)
    # The URLs, prefixes and keys are fake test data.
    templates = [
        "é https://example.com/my-app/{}",
        "https://example.com/api/webhooks/123456789012345678/{}/latest_status?page=2",
        "xoxb-123456789012-1234567890123-{} end",
    ]
    cases = [
        (template, encoding)
        for template in templates
        for encoding in ("base62", "base64", "base64url")
    ]
    detected_spans = scan(
        spark,
        [
            template.format(key(rng, encoding, 40))
            for template, encoding in cases
            for _ in range(50)
        ],
    )
    for i, (template, _) in enumerate(cases):
        expected_span = (template.index("{"), template.index("{") + 40, "random")
        assert detected_spans[50 * i : 50 * (i + 1)].count([expected_span]) >= 45
    assert not any(
        scan(
            spark,
            [
                template.format(token)
                for template in templates
                for token in HUMAN_WRITTEN_STRINGS
            ],
        )
    )
    masked_df = mask_secrets(
        make_documents(spark, [templates[0].format(key(rng, "base62", 40))]), "#"
    )
    assert masked_df.first().text == templates[0].format("#")


def test_detects_token_mixing_base64_and_base64url_characters(spark):
    rng = random.Random(5)
    token = "{}+{}_{}".format(*(key(rng, "base62", length) for length in (16, 2, 16)))
    assert scan(spark, [token]) == [[(0, len(token), "random")]]


def test_longer_keys_have_lower_p_values(spark):
    rng = random.Random(3)
    keys = [key(rng, "base62", length) for length in (20, 44) for _ in range(51)]
    p_values = evaluate(spark, written_p_value(F.col("value")), keys)
    assert sorted(p_values[51:])[25] < sorted(p_values[:51])[25] / 50


def test_fdr_threshold_adjusts_for_token_count(spark):
    p_value_groups = [[0.04], [0.04, 0.9], [0.045, 0.03, 0.04], [0.9, 0.001, 0.04], []]
    threshold = fdr_threshold(F.col("value"), 0.05)
    assert evaluate(spark, threshold, p_value_groups, "array<double>") == [
        0.04,
        None,
        0.045,
        0.001,
        None,
    ]


def test_handles_nulls_duplicates_empty_input_and_conflicting_columns(spark):
    docs_df = table(
        spark, [(1, None), (2, ""), (None, "token=abcdef"), (None, "token=abcdef")]
    )
    assert_rows(
        find_secrets(docs_df).select(F.size("secrets")), [(0,), (0,), (1,), (1,)]
    )
    assert_rows(
        mask_secrets(docs_df, "#"), [(1, None), (2, ""), (None, "#"), (None, "#")]
    )
    assert_columns_preserved(
        mask_secrets(with_conflicting_columns(docs_df, "secrets", "_secrets")),
        "secrets",
        "_secrets",
    )
    assert mask_secrets(docs_df.limit(0)).count() == 0


def test_document_secrets_report_matches_reference_without_python_udfs(
    spark, sample_source
):
    texts = collect_by_id(
        spark.read.parquet(f"{sample_source}/documents.parquet"), "text"
    )
    expected = []
    for doc_id, spans in zip(texts, map(pattern_spans, texts.values())):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in spans
        )
        counts = (serialized_spans.count(kind) for kind, *_ in RULES)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    report_df = document_secrets(spark, sample_source)
    assert_rows(report_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Pandas", get_query_plan(report_df))
