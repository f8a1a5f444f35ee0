"""Array-backed SentencePiece vocabulary and validation of adjacent BPE pieces."""

from itertools import pairwise

import numpy as np
from sentencepiece import SentencePieceProcessor

from lodgemart.llm.batches import PackedTexts

SPACE = "▁"
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_FILTER_BITS = 20
_FILTER_SHIFT = np.uint64(64 - _FILTER_BITS)
# Out-of-vocabulary characters score this far below the lowest piece score, as in SentencePiece.
_UNKNOWN_PENALTY = 10.0


def hash_code_points(code_points: np.ndarray) -> np.ndarray:
    """Hash each code point. A string's hash is the polynomial of these in ``HASH_BASE``."""
    mixed = (code_points + np.uint64(1)) * HASH_BASE
    return (mixed ^ mixed >> np.uint64(31)) * HASH_BASE


class PieceVocabulary:
    """The normal (non-special) pieces of a unigram or BPE model, indexed by 64-bit hash.

    Arrays indexed by id have a trailing sentinel element, selected by the "no piece" id of -1.
    """

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        texts = model.id_to_piece(ids)
        self.unknown = model.unk_id()
        self.longest = max(map(len, texts))
        self.scores = np.full(len(model) + 1, -np.inf)
        self.scores[ids] = model.get_score(ids)
        self.scores[self.unknown] = self.scores[ids].min() - _UNKNOWN_PENALTY
        fallback_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.byte_ids = (
            np.array(fallback_ids, np.int32)
            if all(model.is_byte(fallback_ids))
            else None
        )

        packed = PackedTexts(texts)
        lengths = np.diff(packed.bounds) - 1
        char_hashes = hash_code_points(packed.units)
        hashes = np.zeros(len(ids), np.uint64)
        self._inner_pairs = np.zeros(1 << _FILTER_BITS, bool)
        for offset in range(self.longest):
            active = lengths > offset
            positions = packed.bounds[:-1][active] + offset
            hashes[active] = hashes[active] * HASH_BASE + char_hashes[positions]
            if offset:
                slots = _hash_pairs(
                    packed.units[positions - 1], packed.units[positions]
                )
                self._inner_pairs[slots] = True
        self._hashes, self._shifts = np.zeros((2, len(model) + 1), np.uint64)
        self._hashes[ids], self._shifts[ids] = hashes, HASH_BASE ** lengths.astype(
            np.uint64
        )

        order = np.argsort(hashes)
        self._keys = hashes[order]
        self._ids = np.array(ids, np.int32)[order]
        if (np.diff(self._keys) == 0).any():
            raise ValueError("Two pieces of the model have the same hash")
        self._used_slots = np.zeros(1 << _FILTER_BITS, bool)
        self._used_slots[self._keys >> _FILTER_SHIFT] = True

        # BPE scores are integer merge ranks, whereas unigram scores are log probabilities.
        is_bpe = (self.scores[ids] % 1 == 0).all()
        self.merges = _BpePairValidator(self, dict(zip(texts, ids))) if is_bpe else None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the piece id for each hash, or -1. A leading-bits filter rejects most misses."""
        ids = np.full(hashes.size, -1, np.int32)
        candidates = np.flatnonzero(
            self._used_slots.take((hashes >> _FILTER_SHIFT).view(np.int64))
        )
        candidate_hashes = hashes.ravel()[candidates]
        positions = np.searchsorted(self._keys[:-1], candidate_hashes)
        ids[candidates] = np.where(
            self._keys[positions] == candidate_hashes, self._ids[positions], -1
        )
        return ids.reshape(hashes.shape)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the id of the piece formed by concatenating each pair, or -1."""
        return self.find(self._hashes[left] * self._shifts[right] + self._hashes[right])

    def may_span(self, code_points: np.ndarray) -> np.ndarray:
        """Check whether each adjacent character pair may occur in a piece (no false negatives)."""
        return self._inner_pairs.take(_hash_pairs(code_points[:-1], code_points[1:]))


class _BpePairValidator:
    """Checks whether two pieces can be adjacent in BPE output.

    BPE output is the only segmentation in which every adjacent pair is valid (Berglund, Martens
    and van der Merwe, "Constructing a BPE Tokenization DFA", 2024). Stores every piece's merge
    history: the score of each merge, and the first and last symbols before it is applied.
    """

    def __init__(self, vocab: PieceVocabulary, ids: dict[str, int]):
        self._pieces = vocab
        shape = (len(vocab.scores), vocab.longest)
        scores = vocab.scores.tolist()
        self._next_score = np.full(shape, -np.inf, np.float32)
        self._first, self._last = np.zeros((2, *shape), np.int32)
        # A piece is unreachable if merging stops before it is fully formed.
        self.reachable = np.arange(shape[0]) == vocab.unknown
        for text, piece_id in ids.items():
            symbols = list(text)
            for step in range(len(text)):
                self._first[piece_id, step] = ids[symbols[0]]
                self._last[piece_id, step] = ids[symbols[-1]]
                merge_scores = [
                    scores[ids.get(left + right, -1)]
                    for left, right in pairwise(symbols)
                ]
                if (best_score := max(merge_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_score[piece_id, step], index = (
                    best_score,
                    merge_scores.index(best_score),
                )
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self.reachable[piece_id] = len(symbols) == 1
        self._memo = None

    def adjoin(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each left piece can precede its right piece. Recent results are cached."""
        if self._memo is None:
            self._memo = np.full(1 << _FILTER_BITS, -1)
        pair_keys = left.astype(np.int64) << 31 | right
        slots = (pair_keys.view(np.uint64) * HASH_BASE >> _FILTER_SHIFT).view(np.int64)
        entries = self._memo.take(slots)
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            new_entries = unique_keys << 1 | self._replay(
                *np.divmod(unique_keys, 1 << 31)
            )
            entries[misses] = self._memo[slots[misses]] = new_entries[inverse]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both merge histories and check that no cross-boundary merge takes priority."""
        vocab = self._pieces
        is_valid = np.ones(len(left), bool)
        pair_indices = np.flatnonzero(
            (left != vocab.unknown) & (right != vocab.unknown)
        )
        left_step, right_step = np.zeros((2, len(pair_indices)), np.int64)
        while len(pair_indices):
            left_state = (left[pair_indices], left_step)
            right_state = (right[pair_indices], right_step)
            left_score = self._next_score[left_state]
            right_score = self._next_score[right_state]
            boundary_score = vocab.scores[
                vocab.joined(self._last[left_state], self._first[right_state])
            ]
            # Ties go to the leftmost merge.
            is_valid[pair_indices] = (boundary_score <= left_score) | (
                boundary_score < right_score
            )
            active = is_valid[pair_indices] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step = (left_step + (left_score >= right_score))[active]
            right_step = (right_step + (left_score < right_score))[active]
            pair_indices = pair_indices[active]
        return is_valid


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(0x01000193) + right) * np.uint32(0x9E3779B1) >> (
        32 - _FILTER_BITS
    )
