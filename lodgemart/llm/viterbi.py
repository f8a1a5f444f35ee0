"""Viterbi segmentation of text batches, vectorised over distinct words of equal length."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lodgemart.llm.batches import offsets, concat_ranges, slices
from lodgemart.llm.pieces import HASH_BASE, PieceVocabulary, hash_code_points

# Target number of characters per lattice. A single long word may exceed it.
_LATTICE_CHARACTERS = 1 << 17


def segment_texts(texts: list[str], vocab: PieceVocabulary) -> pa.ListArray:
    """Return the piece ids of each normalised text.

    Texts are split into *words* wherever no piece can span two adjacent characters, so scripts
    without spaces also yield short words. Out-of-vocabulary characters use byte fallback if the
    model has byte pieces; otherwise each run of them becomes a single unknown piece.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_bounds = offsets([len(text) for text in texts])
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[1:-1] = ~vocab.may_span(code_points)
    is_boundary[text_bounds] = True
    word_bounds = np.flatnonzero(is_boundary)

    words = slices(code_points, word_bounds).dictionary_encode()
    word_code_points = np.frombuffer(words.dictionary.buffers()[2] or b"", np.uint32)
    lengths = pc.binary_length(words.dictionary).to_numpy() // code_points.itemsize
    encoded = _segment_words(word_code_points, lengths, vocab).take(words.indices)
    ids = encoded.values.to_numpy()
    id_offsets = encoded.offsets.to_numpy()
    id_offsets = id_offsets[np.searchsorted(word_bounds, text_bounds)]

    if vocab.byte_ids is None:
        unknown = np.flatnonzero(ids == vocab.unknown)
        repeats = np.setdiff1d(unknown[1:][np.diff(unknown) == 1], id_offsets)
        ids = np.delete(ids, repeats)
        id_offsets = id_offsets - np.searchsorted(repeats, id_offsets)
    return pa.ListArray.from_arrays(id_offsets, ids)


def find_best_paths(words: np.ndarray, vocab: PieceVocabulary) -> np.ndarray:
    """Find the Viterbi path for each word, given one column of code points per word.

    The result holds each piece's id at its last character and -1 elsewhere. With a unigram model,
    the path score is the sum of its piece scores. A BPE model also disallows transitions between
    pieces that BPE would never leave adjacent.
    """
    lattice = _build_lattice(words, vocab)
    length, num_words = words.shape
    word_indices = np.arange(num_words)
    best_scores = np.zeros((length + 1, num_words))
    last_piece = np.full((length + 1, num_words), vocab.unknown, np.int32)
    backpointers = np.zeros((length + 1, num_words), np.int64)
    for end in range(1, length + 1):
        min_start = max(end - lattice.shape[1], 0)
        candidates = lattice[end - 1, min_start - end :]
        if vocab.merges:
            candidate_indices = np.flatnonzero(candidates >= 0)
            left = last_piece[min_start:end].take(candidate_indices)
            right = candidates.take(candidate_indices)
            allowed = vocab.merges.reachable[right] & vocab.merges.adjoin(left, right)
            candidates.put(candidate_indices[~allowed], -1)
        scores = best_scores[min_start:end] + vocab.scores.take(candidates)
        best = scores.argmax(axis=0)
        best_scores[end], last_piece[end] = (
            scores[best, word_indices],
            candidates[best, word_indices],
        )
        backpointers[end] = min_start + best

    paths = np.full(words.shape, -1, np.int32)
    ends = np.full(num_words, length)
    while len(word_indices):
        paths[ends - 1, word_indices] = last_piece[ends, word_indices]
        ends = backpointers[ends, word_indices]
        word_indices = word_indices[ends > 0]
        ends = ends[ends > 0]
    return paths


def _build_lattice(words: np.ndarray, vocab: PieceVocabulary) -> np.ndarray:
    """Return piece ids for all substrings, indexed by end position, descending length and word."""
    max_piece_length = min(vocab.longest, len(words))
    lattice = np.full((len(words), max_piece_length, words.shape[1]), -1, np.int32)
    hashes = char_hashes = hash_code_points(words)
    for size in range(1, max_piece_length + 1):
        lattice[size - 1 :, -size] = vocab.find(hashes)
        hashes = hashes[:-1] * HASH_BASE + char_hashes[size:]
    lattice[:, -1][lattice[:, -1] < 0] = vocab.unknown
    return lattice


def _segment_words(
    code_points: np.ndarray, lengths: np.ndarray, vocab: PieceVocabulary
) -> pa.ListArray:
    """Return the piece ids of each word, given concatenated code points and word lengths."""
    word_bounds = offsets(lengths)
    paths = np.empty(word_bounds[-1], np.int32)
    for length in np.unique(lengths).tolist():
        starts = word_bounds[:-1][lengths == length]
        batch_size = _LATTICE_CHARACTERS // length + 1
        for batch_start in range(0, len(starts), batch_size):
            positions = (
                np.arange(length)[:, None]
                + starts[batch_start : batch_start + batch_size]
            )
            paths[positions] = find_best_paths(code_points[positions], vocab)

    positions = np.flatnonzero(paths >= 0)
    ids = paths[positions]
    id_offsets = np.searchsorted(positions, word_bounds)
    if vocab.byte_ids is not None and len(
        unknown := np.flatnonzero(ids == vocab.unknown)
    ):
        unknown_code_points = code_points[positions[unknown]]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        utf8_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(ids, sizes)
        new_offsets = offsets(sizes)
        ids[concat_ranges(new_offsets[unknown], sizes[unknown])], id_offsets = (
            vocab.byte_ids[utf8_bytes],
            new_offsets[id_offsets],
        )
    return pa.ListArray.from_arrays(id_offsets, ids)
