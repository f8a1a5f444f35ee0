"""A run-length Burrows-Wheeler transform (BWT) index over the byte strings of one shard.

Only the BWT runs are stored, with the suffix array sampled at both ends of each run
(Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs
Bounded Space", 2020). Matching statistics are streamed as in Boucher et al., "PHONI" (2021).
"""

from typing import NamedTuple

import numpy as np

from lodgemart.llm.batches import PackedTexts, change_mask, offsets

_WORD_BYTES = 8


class Matches(NamedTuple):
    """Each position's suffix array ``row`` and its common prefix lengths with the adjacent rows."""

    row: np.ndarray
    above: np.ndarray
    below: np.ndarray

    @property
    def length(self) -> np.ndarray:
        """The length of the longest substring at each position that also occurs elsewhere."""
        return np.maximum(self.above, self.below)


class RunIndex:
    """An index over concatenated strings; string ``i`` starts at position ``bounds[i]``."""

    def __init__(self, strings: list[bytes]):
        packed = PackedTexts(strings)
        self.bounds = packed.bounds
        # Terminate each string with a unique sentinel so that matches cannot cross into the next.
        symbols = packed.units.astype(np.int32) + len(strings)
        symbols[self.bounds[1:] - 1] = np.arange(len(strings))
        # For each position, store the remaining string length and one machine word of lookahead.
        self._left = np.repeat(self.bounds[1:] - 1, np.diff(self.bounds)) - np.arange(
            len(symbols)
        )
        padded = np.pad(packed.units, (0, _WORD_BYTES))
        self._ahead = np.ndarray(len(symbols), "<u8", padded, strides=(1,)).copy()

        preceding = (build_suffix_array(symbols) - 1) % len(symbols)
        bwt = symbols[preceding]
        self.first_rows = np.flatnonzero(change_mask(bwt))
        self.last_rows = np.append(self.first_rows[1:], len(symbols)) - 1

        # LF-mapping moves each run as a contiguous block into sorted symbol order.
        order = np.argsort(bwt[self.first_rows], kind="stable")
        run_ranks = np.argsort(order)
        run_lengths = self.last_rows - self.first_rows + 1
        self._shift = offsets(run_lengths[order])[run_ranks] - self.first_rows
        self._sample_above = np.roll(preceding[self.last_rows[order]], 1)[run_ranks]
        self._sample_below = np.roll(preceding[self.first_rows[order]], -1)[run_ranks]

    def matching_statistics(self) -> Matches:
        """Compute matching statistics by scanning all strings backwards in lockstep.

        Within a run, each step extends the match by one symbol. At a run boundary it restarts from
        the sample of the nearest run of that symbol. All restart lengths are computed in one batch.
        """
        rows, run_ids = np.zeros((2, self.bounds[-1]), np.int64)
        starts = self.bounds[:-1]
        positions = self.bounds[1:] - 1
        rows[positions] = np.arange(len(positions))
        while (active := positions > starts).any():
            starts = starts[active]
            positions = positions[active] - 1
            row = rows[positions + 1]
            run_ids[positions] = run_id = np.searchsorted(self.last_rows, row)
            rows[positions] = row + self._shift[run_id]

        def compute_lengths(
            boundary_rows: np.ndarray, samples: np.ndarray
        ) -> np.ndarray:
            restarts = np.flatnonzero(
                (np.roll(rows, -1) == boundary_rows[run_ids]) | (self._left == 0)
            )
            match_ends = restarts + self._common_length(
                restarts, samples[run_ids[restarts]]
            )
            return np.repeat(match_ends, np.diff(restarts, prepend=-1)) - np.arange(
                len(rows)
            )

        above = compute_lengths(self.first_rows, self._sample_above)
        return Matches(rows, above, compute_lengths(self.last_rows, self._sample_below))

    def later_occurrences(self, length: int) -> np.ndarray:
        """Return a mask of the positions whose ``length``-byte substring also occurs earlier."""
        matches = self.matching_statistics()
        is_duplicate = matches.length >= length
        positions = np.flatnonzero(is_duplicate)
        positions = positions[np.argsort(matches.row[positions])]
        # Occurrences of a substring occupy consecutive rows, and the first row has no match above.
        group_starts = np.flatnonzero(matches.above[positions] < length)
        is_duplicate[np.minimum.reduceat(positions, group_starts)] = False
        return is_duplicate

    def _common_length(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        limits = np.minimum(self._left[left], self._left[right])
        lengths = np.zeros(len(left), np.int64)
        active = np.arange(len(left))
        offset = 0
        while len(active):
            diff_bits = (
                self._ahead[left[active] + offset] ^ self._ahead[right[active] + offset]
            )
            # The trailing zero bits of the XOR correspond to the matching prefix bytes.
            lengths[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
            offset += _WORD_BYTES
            active = active[(diff_bits == 0) & (offset < limits[active])]
        return np.minimum(lengths, limits)


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by sorting on increasingly long prefixes. The last symbol must be unique."""
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        bits = max(int(ranks.max()).bit_length(), 1)
        keys = np.zeros_like(ranks)
        ranks_per_key = 63 // bits
        for i in range(ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        is_new_key = change_mask(keys[order])
        if is_new_key.all():
            return order
        ranks[order], prefix_length = (
            np.cumsum(is_new_key),
            prefix_length * ranks_per_key,
        )
