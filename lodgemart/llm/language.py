"""Language identification using a byte-level CNN applied to every window of each text."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgemart.llm.batches import offsets, text_bytes, with_text_columns
from lodgemart.llm.byte_network import PADDING, ByteNetwork

UNDETERMINED = "und"

_WINDOW_BYTES = 96
_WINDOWS_PER_EXAMPLE = 12
# ASCII letters and all non-ASCII bytes except padding count as letters.
_IS_LETTER_BYTE = np.array(
    [chr(byte).isalpha() or byte > 0x7F for byte in range(PADDING)] + [False]
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the language label for each of its classes."""

    languages: list[str]
    network: ByteNetwork


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of ``text``, and its ``score`` from 0 to 1.

    The score is the mean probability over the text's windows, weighted by letter count, so a
    bilingual text scores roughly the share of its main language. Ties are broken alphabetically.

    Null texts and texts without letters get ``und`` with score 0. Rows are scored independently, so
    duplicates get the same result, other columns may be null and empty input gives empty output.
    Existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    def predict(texts: list[bytes]) -> list[np.ndarray]:
        windows, starts = _split_into_windows(texts)
        letter_counts = _IS_LETTER_BYTE.take(windows).sum(axis=1, keepdims=True)
        votes = np.add.reduceat(
            model.network.probabilities(windows) * letter_counts, starts
        )
        scores = votes.max(axis=1) / np.maximum(votes.sum(axis=1), 1e-9)
        return [np.array(model.languages, object)[votes.argmax(axis=1)], scores]

    predictions = with_text_columns(docs, predict, "lang_pred string, score double")
    is_identified = _has_letter() & (F.col("lang_pred") != UNDETERMINED)
    return predictions.withColumns(
        {
            "lang_pred": F.when(is_identified, F.col("lang_pred")).otherwise(
                UNDETERMINED
            ),
            "score": F.when(is_identified, F.col("score")).otherwise(0.0),
        }
    )


def train_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    per_language: int = 1_000,
    steps: int = 800,
) -> LanguageModel:
    """Train a model on windows sampled throughout ``text``, using ``lang`` as the label.

    About ``per_language`` distinct texts per language are sampled by hash, up to ``max_examples``
    in total. Rows with a null language or no letters are ignored. If no rows remain, the model
    predicts ``und`` for every text.
    """
    num_positions = F.greatest(F.length("data") - _WINDOW_BYTES + 1, F.lit(1))
    starts = (
        F.pmod(F.xxhash64("lot", F.lit(n)), num_positions) + 1
        for n in range(_WINDOWS_PER_EXAMPLE)
    )
    excerpts = F.array(
        *(F.substring("data", start.cast("int"), _WINDOW_BYTES) for start in starts)
    )
    texts = docs.filter(F.col("lang").isNotNull() & _has_letter()).select(
        "lang", text_bytes().alias("data"), F.xxhash64("text").alias("lot")
    )
    lang_counts = texts.groupBy("lang").agg(F.count_distinct("lot").alias("count"))
    # The model cannot learn more languages than it has examples, which bounds the broadcast size.
    lang_counts = lang_counts.orderBy(F.desc("count"), "lang").limit(max_examples)
    examples = (
        texts.join(F.broadcast(lang_counts), "lang")
        .withColumn("turn", F.pmod("lot", "count"))
        .filter(F.col("turn") < per_language)
        .select("turn", "lang", excerpts.alias("excerpts"))
        .distinct()
        .orderBy("turn", "lang", "excerpts")
        .take(max_examples)
    )
    if not examples:
        return LanguageModel([UNDETERMINED], ByteNetwork(1))
    languages, labels = np.unique(
        [example.lang for example in examples], return_inverse=True
    )
    windows, _ = _split_into_windows(
        [bytes(excerpt) for example in examples for excerpt in example.excerpts]
    )
    network = ByteNetwork(len(languages))
    network.fit(windows, np.repeat(labels, _WINDOWS_PER_EXAMPLE), steps)
    return LanguageModel(languages.tolist(), network)


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return padded fixed-size windows, at least one per text, and each text's start index."""
    counts = [max(-(-len(text) // _WINDOW_BYTES), 1) for text in texts]
    padded = (
        text.ljust(n * _WINDOW_BYTES, bytes([PADDING]))
        for text, n in zip(texts, counts)
    )
    windows = np.frombuffer(b"".join(padded), np.uint8).reshape(-1, _WINDOW_BYTES)
    return windows, offsets(counts)[:-1]
