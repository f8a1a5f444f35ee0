"""A bit-sliced index over one block of integer vectors.

A *slice* is a bitmap with one bit per row: one bit position of one attribute. Sums and top-k rows
are computed on whole slices (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).
"""

from functools import cached_property

import numpy as np


def slice_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each attribute's minimum and the bit-sliced deltas from it, by attribute and bit."""
    floors = vectors.min(axis=0)
    deltas = np.ascontiguousarray((vectors - floors).T).view(np.uint64)
    bits = range(max(int(deltas.max()).bit_length(), 1))
    return floors, np.stack(
        [pack_bitmap(deltas & (1 << bit) != 0) for bit in bits], axis=1
    )


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    packed = np.packbits(flags, axis=-1, bitorder="little")
    words = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64)), np.uint64)
    words.view(np.uint8)[..., : packed.shape[-1]] = packed
    return words


class SlicedBlock:
    """A block of rows in ascending order of ``ids``, encoded by ``slice_vectors``."""

    def __init__(self, ids: np.ndarray, floors: np.ndarray, slices: np.ndarray):
        self.ids, self.floors = ids, floors
        slices = slices.reshape(len(floors), -1, -(-len(ids) // 64))
        self.digits = slices.shape[1]
        # A negative weight adds the complement, which differs from the negation by a constant.
        self._by_sign = np.stack([slices, ~slices])

    def top(
        self, weights: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unordered ids and inner products of the top-k rows, excluding ``own_id``."""
        weights = weights[: len(self.floors)]
        sum_slices = self._weighted_sum(weights)
        rows = _top_k_rows(sum_slices, pack_bitmap(self.ids != own_id), k)

        bits = (sum_slices[:, rows // 64] >> (rows % 64).astype(np.uint64)) & 1
        sums = (bits << np.arange(len(sum_slices), dtype=np.uint64)[:, None]).sum(
            axis=0
        )
        offsets = self.floors[: len(weights)] + np.where(
            weights < 0, 2**self.digits - 1, 0
        )
        return self.ids[rows], sums.view(np.int64) + weights @ offsets

    def wide_top(
        self, weights: np.ndarray, k: int, own_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``top``, but compute the products as Python integers to avoid overflow.

        Floating-point estimates and their error bounds prune rows that cannot be in the top k.
        """
        weights = weights[: len(self.floors)]
        is_eligible = self.ids != own_id
        ids = self.ids[is_eligible]
        vectors = self._vectors[is_eligible, : len(weights)]
        if len(ids) > k:
            terms = vectors * weights.astype(float)
            estimates = terms.sum(axis=1)
            error = np.abs(terms).sum(axis=1) * (len(weights) + 4) * np.finfo(float).eps
            is_candidate = estimates + error >= np.partition(estimates - error, -k)[-k]
            ids = ids[is_candidate]
            vectors = vectors[is_candidate]
        products = (vectors.astype(object) * weights.astype(object)).sum(axis=1)
        top_indices = np.argsort(-products, kind="stable")[:k]
        return ids[top_indices], products[top_indices]

    @cached_property
    def _vectors(self) -> np.ndarray:
        deltas = np.zeros((len(self.floors), len(self.ids)), np.uint64)
        for bit in range(self.digits):
            packed = self._by_sign[0, :, bit].view(np.uint8)
            bits = np.unpackbits(
                packed, axis=-1, count=len(self.ids), bitorder="little"
            )
            deltas |= bits.astype(np.uint64) << bit
        return deltas.view(np.int64).T + self.floors

    def _weighted_sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the bit slices of the weighted sum, using shift-and-add multiplication."""
        attributes, shifts = np.nonzero(np.abs(weights)[:, None] >> np.arange(32) & 1)
        bit_positions = (shifts[:, None] + np.arange(self.digits)).ravel()
        terms, bits = np.divmod(np.argsort(bit_positions), self.digits)
        attributes = attributes[terms]
        addends = self._by_sign[(weights[attributes] < 0).astype(int), attributes, bits]

        columns = np.split(addends, np.cumsum(np.bincount(bit_positions))[:-1])[::-1]
        sum_slices, carries = [], []
        while columns or carries:
            bit_slice, carries = _add_bitmaps(np.concatenate(carries + columns[-1:]))
            sum_slices.append(bit_slice)
            del columns[-1:]
        return np.array(sum_slices)


def _add_bitmaps(stack: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Add the bitmaps of one bit position with full adders. Return the sum slice and carries."""
    carries = []
    while third := len(stack) // 3:
        first = stack[:third]
        second = stack[third : 2 * third]
        last = stack[2 * third : 3 * third]
        partial_sum = first ^ second
        carries.append(first & second | partial_sum & last)
        last ^= partial_sum
        stack = stack[2 * third :]
    if len(stack) == 2:
        carries.append(stack[:1] & stack[1:])
    return np.bitwise_xor.reduce(stack), carries


def _top_k_rows(sum_slices: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the top-k row indices, narrowing the candidates from the most significant slice down.

    The remaining candidates are tied at the k-th score, so ties are broken by row order.
    """
    selected = np.zeros_like(candidates)
    for bit_slice in sum_slices[::-1]:
        tentative = selected | candidates & bit_slice
        if np.bitwise_count(tentative).sum() > k:
            candidates = candidates & bit_slice
        else:
            selected = tentative
            candidates = candidates & ~bit_slice
    return np.concatenate([_set_bit_indices(selected), _set_bit_indices(candidates)])[
        :k
    ]


def _set_bit_indices(words: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.unpackbits(words.view(np.uint8), bitorder="little").view(bool)
    )
