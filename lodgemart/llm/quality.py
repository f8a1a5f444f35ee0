"""Score text quality using two fixed rules and boosted trees over text statistics."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.batches import with_text_columns
from lodgemart.llm.boosting import Forest, fit_forest
from lodgemart.llm.text_statistics import COUNTS, compute_text_statistics
from lodgemart.llm.training import sample_labelled_texts

# Each feature is a (numerator, denominator) pair of counts. No denominator means the raw count.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "variety": ("n_distinct_words", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "sentences": ("n_sentence_lines", "n_lines"),
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "exclamations": ("n_exclamations", "n_words"),
}
# The score is non-decreasing (1) or non-increasing (-1) in these features, regardless of labels.
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "variety": 1,
    "repeated_words": -1,
    "repeated_lines": -1,
    "symbols": -1,
    "capitals": -1,
    "exclamations": -1,
}


def score_quality(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the ``COUNTS`` of each full ``text``, ``quality_score``, ``base_failed`` and ``kept``.

    A text fails the base rules if it has too few words or too many in repeated windows. It is
    marked ``kept`` if it passes them and its score is at least ``min_score``.

    Null and empty texts have zero counts and fail. Rows are scored independently, so duplicates
    get the same result, other columns may be null and empty input returns no rows. Existing
    columns with the same names as the outputs are overwritten.
    """

    def score_batch(texts: list[bytes]) -> list[np.ndarray]:
        counts = compute_text_statistics(texts)
        return [
            *(counts[name] for name in COUNTS),
            forest.probabilities(_build_features(counts)),
        ]

    schema = ", ".join([*(f"{name} long" for name in COUNTS), "quality_score double"])
    word_count = F.col("n_words")
    base_failed = (word_count < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * word_count
    )
    return with_text_columns(docs, score_batch, schema).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (F.col("quality_score") >= min_score),
        }
    )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    max_examples: int = 20_000,
) -> Forest:
    """Fit a forest to the texts of at most ``max_examples`` ids that have a ``quality`` label.

    Without labels every text scores 0.5, so only the base rules apply.
    """
    examples = with_text_columns(
        sample_labelled_texts(docs, labels, "quality", max_examples),
        lambda texts: _build_features(compute_text_statistics(texts)).T,
        ", ".join(f"{name} double" for name in FEATURES),
    )
    rows = sorted(examples.select("label", *FEATURES).collect())
    rows = np.array(rows, float).reshape(-1, 1 + len(FEATURES))
    return fit_forest(
        rows[:, 1:],
        rows[:, 0],
        [monotone_constraints.get(name, 0) for name in FEATURES],
    )


def _build_features(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = (
        counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
        for numerator, denominator in FEATURES.values()
    )
    return np.stack(list(ratios), axis=1)
