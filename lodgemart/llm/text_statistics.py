"""Exact per-text statistics, vectorised over a batch of texts."""

import numpy as np
import pandas as pd

from lodgemart.llm.batches import PackedTexts, change_mask, is_word_byte, runs, slices

COUNTS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "the characters # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that the text holds twice or more",
    "n_distinct_words": "different words",
    "n_lines": "lines with a word",
    "n_sentence_lines": "lines whose last word ends in . ! or ?",
    "n_capitals": "the letters A to Z",
    "n_digits": "the digits 0 to 9",
    "n_exclamations": "exclamation marks",
}


def compute_text_statistics(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Compute the statistics listed in ``COUNTS`` for each UTF-8 text."""
    packed = PackedTexts(texts)
    data = packed.units
    word_mask = is_word_byte(packed.units)
    starts, ends = runs(word_mask)
    word_codes = _factorize_spans_per_text(packed, starts, ends)

    newlines = np.flatnonzero(data == ord("\n"))
    cumulative_words = np.searchsorted(starts, newlines)
    has_words = np.diff(cumulative_words, prepend=0) > 0
    line_starts = np.append(0, newlines[:-1] + 1)[has_words]
    line_ends = newlines[has_words]
    line_codes = _factorize_spans_per_text(packed, line_starts, line_ends)
    is_sentence = np.isin(data[ends[cumulative_words[has_words] - 1] - 1], list(b".!?"))

    byte_counts = np.stack(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    byte = np.arange(256)
    return {
        "n_words": packed.count(starts),
        "word_chars": byte_counts[:, is_word_byte(byte) & (byte & 0xC0 != 0x80)].sum(
            axis=1
        ),
        "n_symbols": byte_counts[:, list(b"#*$%&|<>")].sum(axis=1),
        "n_dup_lines": packed.count(line_starts[~_is_first_occurrence(line_codes)]),
        "n_repeat_words": packed.count(starts[_in_repeated_window(word_codes)]),
        "n_distinct_words": packed.count(starts[_is_first_occurrence(word_codes)]),
        "n_lines": packed.count(line_starts),
        "n_sentence_lines": packed.count(line_starts[is_sentence]),
        "n_capitals": byte_counts[:, ord("A") : ord("Z") + 1].sum(axis=1),
        "n_digits": byte_counts[:, ord("0") : ord("9") + 1].sum(axis=1),
        "n_exclamations": byte_counts[:, ord("!")],
    }


def _factorize_spans_per_text(
    packed: PackedTexts, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Assign codes to byte spans in order of first appearance. Equal spans in a text share a code."""
    bounds = np.append(np.stack([starts, ends], axis=1), len(packed.units))
    spans = slices(packed.units, bounds).take(np.arange(len(starts)) * 2)
    codes = spans.dictionary_encode().indices.to_numpy()
    return pd.factorize(packed.owners(starts) * len(starts) + codes)[0]


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return change_mask(np.maximum.accumulate(codes))


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated eight-word window.

    The width doubles from one word to eight, since a window repeats only if both halves do.
    A window spanning two texts contains codes from both, so it never matches another window.
    """
    positions = np.arange(len(word_codes))
    codes = word_codes
    width = 1
    while True:
        is_repeated = np.bincount(codes)[codes] > 1
        positions = positions[is_repeated]
        codes = codes[is_repeated]
        if width == 8:
            break
        code_by_position = np.full(len(word_codes) + width, -1)
        code_by_position[positions] = codes
        second_halves = code_by_position[positions + width]
        both_repeat = second_halves >= 0
        codes = pd.factorize(
            codes[both_repeat] * len(word_codes) + second_halves[both_repeat]
        )[0]
        positions = positions[both_repeat]
        width = 2 * width
    covered = np.zeros(len(word_codes), bool)
    covered[positions[:, None] + np.arange(width)] = True
    return covered
