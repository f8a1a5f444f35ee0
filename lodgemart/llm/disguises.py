"""Normalize obfuscated words so that they can be matched against a lexicon.

Substitutions (``1d10t``), accents, invisible characters, repeated letters (``stuuupid``) and
separators (``i.d.i.o.t``) push a word beyond the edit distance allowed for misspellings.
"""

import unicodedata

import numpy as np

from lodgemart.llm.batches import change_mask, concat_ranges, runs
from lodgemart.llm.lexicon import BMP_SIZE

# Digits, symbols, and Cyrillic and Greek homoglyphs used in place of each Latin letter.
CHAR_SUBSTITUTIONS = {
    "a": "4@аα",
    "c": "с",
    "e": "3еε",
    "i": "1іι",
    "o": "0оο",
    "p": "рρ",
    "s": "5$ѕ",
    "t": "7",
    "x": "х",
    "y": "у",
}
# Characters that may separate the letters of a spelled-out word.
SEPARATORS = " .-_"

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
_SUBSTITUTE_TO_LETTER = {
    sub: letter for letter, subs in CHAR_SUBSTITUTIONS.items() for sub in subs
}


class Deobfuscator:
    """Normalizes obfuscated words using per-character lookup tables."""

    def __init__(self):
        lowered = [chr(code_point).lower()[0] for code_point in range(BMP_SIZE)]
        normalized = list(map(_normalize_char, lowered))
        self._readings = np.array(list(map(ord, normalized)), np.uint32)
        self._is_mask = self._readings != list(map(ord, lowered))
        self._is_letter = np.array(list(map(str.isalpha, normalized)))

    def words(self, code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalized letters and source positions of obfuscated words in packed texts.

        Each word keeps its trailing whitespace. Words that are not obfuscated are omitted.
        """
        letters = self._readings.take(code_points, mode="clip")
        is_letter = self._is_letter.take(code_points, mode="clip")
        drop_mask = letters == ord(_ZERO_WIDTH_SPACE)
        drop_mask |= _find_repeated_letters(letters) & is_letter
        drop_mask[_find_letter_separators(code_points, is_letter)] = True

        starts, ends = runs((code_points > ord(" ")) | drop_mask)
        edit_positions = np.flatnonzero(
            drop_mask | self._is_mask.take(code_points, mode="clip")
        )
        word_indices = np.searchsorted(ends, edit_positions, "right")
        obfuscated_words = word_indices[change_mask(word_indices)]
        positions = concat_ranges(
            starts[obfuscated_words], (ends - starts)[obfuscated_words] + 1
        )
        positions = positions[~drop_mask[positions]]
        return letters[positions], positions


def _normalize_char(character: str) -> str:
    if unicodedata.category(character) in ("Cf", "Mn"):
        return _ZERO_WIDTH_SPACE
    base = (
        unicodedata.normalize("NFKD", character)[0]
        if character.isalnum()
        else character
    )
    return _SUBSTITUTE_TO_LETTER.get(base, base)


def _find_repeated_letters(letters: np.ndarray) -> np.ndarray:
    """Return a mask of all but the first letter in each run of three or more identical letters."""
    repeats = ~change_mask(letters)
    return repeats & (np.roll(repeats, 1) | np.roll(repeats, -1))


def _find_letter_separators(
    code_points: np.ndarray, is_letter: np.ndarray
) -> np.ndarray:
    """Return the positions of identical separators between three or more isolated letters."""
    is_isolated = is_letter & ~np.roll(is_letter, 1) & ~np.roll(is_letter, -1)
    gaps = np.flatnonzero(is_isolated[:-2] & is_isolated[2:]) + 1
    gaps = gaps[np.isin(code_points[gaps], list(map(ord, SEPARATORS)))]
    paired = (np.diff(gaps) == 2) & (code_points[gaps[:-1]] == code_points[gaps[1:]])
    return np.append(gaps[:-1][paired], gaps[1:][paired])
