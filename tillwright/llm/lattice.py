"""Subword segmentation lattices with the Viterbi, forward and forward-backward algorithms (Kudo, ACL 2018)."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tillwright.llm.batches import from_bytes, iter_slices, concat_lists, to_bytes
from tillwright.llm.trie import TERMINATOR
from tillwright.llm.vocabulary import Vocabulary

# A lattice uses a few hundred bytes of memory per byte of text.
_LATTICE_BYTES = 128 << 10


def best_pieces(words: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Return each word's highest-scoring segmentation (Viterbi). Ties go to the longer final piece."""
    lattices, chunk_offsets = _build_lattices(words, vocabulary)
    return concat_lists(
        pa.concat_arrays(
            [lattice.best_pieces(vocabulary.scores) for lattice in lattices]
        ),
        chunk_offsets,
    )


def log_likelihoods(
    words: pa.Array, vocabulary: Vocabulary, log_probs: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood over all segmentations, per column of ``log_probs`` (forward algorithm)."""
    lattices, chunk_offsets = _build_lattices(words, vocabulary)
    chunk_scores = np.concatenate(
        [lattice.log_likelihoods(log_probs) for lattice in lattices]
    )
    return np.add.reduceat(chunk_scores, chunk_offsets[:-1])


def expected_counts(
    words: pa.Array, vocabulary: Vocabulary, log_probs: np.ndarray, times: np.ndarray
) -> np.ndarray:
    """Return each piece's expected count, given the word frequencies in ``times`` (forward-backward algorithm)."""
    lattices, chunk_offsets = _build_lattices(words, vocabulary)
    counts = np.zeros(len(log_probs))
    times = np.repeat(times, np.diff(chunk_offsets))
    for lattice in lattices:
        word_counts, times = np.split(times, [lattice.n_words])
        counts += lattice.expected_counts(log_probs, word_counts)
    return counts


def _build_lattices(
    words: pa.Array, vocabulary: Vocabulary
) -> tuple[Iterator["_Lattice"], np.ndarray]:
    """Return size-bounded lattices over word chunks, and the offsets that delimit each word's chunks.

    An oversized word, such as an encoded image, is split between two characters that are never adjacent in a piece,
    so segmentation is unaffected. A run with no such split point, like a single repeated letter, has to stay whole.
    """
    data, offsets = to_bytes(words)
    safe_splits = (
        np.flatnonzero(
            ~vocabulary.inner_pairs[data[:-1], data[1:]] & (data[1:] & 0xC0 != 0x80)
        )
        + 1
    )
    splits = safe_splits[np.diff(safe_splits // _LATTICE_BYTES, prepend=0) > 0]
    chunks = from_bytes(data, np.sort(np.concatenate([offsets, splits])))
    chunk_offsets = np.arange(len(offsets)) + np.searchsorted(splits, offsets)
    return (
        _Lattice(batch, vocabulary) for batch in iter_slices(chunks, _LATTICE_BYTES)
    ), chunk_offsets


class _Lattice:
    """Segmentation lattice for a batch of words. Nodes are byte positions and edges are pieces.

    A character that is not itself a piece falls back to one edge per byte. Every segmentation passes through the cut
    vertices (``_joints``), which no edge spans, so the segments between them are independent and solved in parallel.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = to_bytes(words)
        data = np.insert(data, offsets[1:], TERMINATOR)
        self.n_words = len(words)
        self._word_starts = offsets + np.arange(len(offsets))
        self._size = len(data)

        is_char_start = data & 0xC0 != 0x80
        start, end, piece = vocabulary.trie.matches(data, np.flatnonzero(is_char_start))
        char_index = np.cumsum(is_char_start)
        is_piece = np.zeros(self._size + 1, bool)
        is_piece[char_index[start[char_index[end] - char_index[start] == 1]]] = True
        fallback_starts = np.flatnonzero(~is_piece[char_index] & (data != TERMINATOR))
        self._start = np.concatenate([fallback_starts, start])
        self._end = np.concatenate([fallback_starts + 1, end])
        self._piece = np.concatenate(
            [vocabulary.byte_ids[data[fallback_starts]], piece]
        )

        n_opened, n_closed = (
            np.bincount(nodes, minlength=self._size)
            for nodes in (self._start + 1, self._end)
        )
        is_cut_vertex = np.cumsum(n_opened - n_closed) == 0
        self._joints = np.flatnonzero(is_cut_vertex)
        segment_index = np.cumsum(is_cut_vertex)[self._start]
        self._left, self._right = (
            self._joints[segment_index - 1],
            self._joints[segment_index],
        )

    def best_pieces(self, scores: np.ndarray) -> pa.ListArray:
        best_scores, predecessors = self._sweep(
            self._start, self._end, self._left, scores, np.maximum
        )
        best_edges = np.flatnonzero(
            best_scores[predecessors] + scores[self._piece] == best_scores[self._end]
        )
        backpointers = np.full(self._size + 1, -1)
        np.maximum.at(backpointers, self._end[best_edges], best_edges)

        piece_ids = np.full(self._size, -1, np.int32)
        edges = backpointers[self._joints]
        while len(edges := edges[edges >= 0]):
            piece_ids[self._start[edges]] = self._piece[edges]
            edges = backpointers[predecessors[edges]]
        starts = np.flatnonzero(piece_ids >= 0)
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, self._word_starts).astype(np.int32),
            piece_ids[starts],
        )

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        forward, _ = self._sweep(
            self._start, self._end, self._left, log_probs, np.logaddexp
        )
        return np.add.reduceat(
            forward[self._joints], np.searchsorted(self._joints, self._word_starts[:-1])
        )

    def expected_counts(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        forward, predecessors = self._sweep(
            self._start, self._end, self._left, log_probs, np.logaddexp
        )
        backward, successors = self._sweep(
            self._end, self._start, self._right, log_probs, np.logaddexp
        )
        posterior = np.exp(
            forward[predecessors]
            + log_probs[self._piece]
            + backward[successors]
            - forward[self._right]
        )
        counts = np.repeat(word_counts, np.diff(self._word_starts))
        return np.bincount(self._piece, posterior * counts[self._start], len(log_probs))

    def _sweep(
        self,
        source: np.ndarray,
        target: np.ndarray,
        origin: np.ndarray,
        scores: np.ndarray,
        combine: np.ufunc,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's combined path score from its segment's origin, and the score index each edge extends.

        Edges that leave an origin extend a trailing sentinel entry, which stays 0.
        """
        source = np.where(source == origin, self._size, source)
        distance = np.abs(target - origin)
        order = np.argsort(distance * self._size + target)
        sources = source[order]
        pieces = self._piece[order]
        edge_offsets = np.flatnonzero(np.diff(target[order], prepend=-1, append=-1))
        first_edges = order[edge_offsets[:-1]]
        nodes = target[first_edges]

        totals = np.zeros((self._size + 1, *scores.shape[1:]), scores.dtype)
        for low, high in pairwise(
            np.flatnonzero(np.diff(distance[first_edges], prepend=-1, append=-1))
        ):
            edges = slice(edge_offsets[low], edge_offsets[high])
            path_scores = totals.take(sources[edges], axis=0) + scores.take(
                pieces[edges], axis=0
            )
            totals[nodes[low:high]] = combine.reduceat(
                path_scores, edge_offsets[low:high] - edges.start
            )
        return totals, source
