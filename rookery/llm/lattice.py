"""Forward-backward algorithm over all segmentations of words into pieces from a fixed vocabulary."""

import base64
from collections.abc import Iterable
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from rookery.llm.texts import flatten_bytes, expand_run_lengths

# With these limits, a constant per-byte scale factor keeps the sums within double-precision range.
MAX_WORD_BYTES = 64
MIN_PROBABILITY = 1e-9
_BYTE_SCALE = MIN_PROBABILITY**-0.5


class Vocabulary:
    """Trie of byte strings with vectorised lookup. Includes every single byte, so any word can be segmented."""

    def __init__(self, pieces: Iterable[bytes]):
        pieces = sorted(
            {bytes([byte]) for byte in range(256)}
            | {p for p in pieces if 0 < len(p) <= MAX_WORD_BYTES}
        )
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(len(piece) + 1)}
        )
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        self.lengths = np.array([len(piece) for piece in pieces])
        self.steps = pd.Index(
            [-1, *(node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:])]
        )
        self.piece_at_node = np.full(len(prefixes), -1)
        self.piece_at_node[[node_ids[piece] for piece in pieces]] = np.arange(
            len(pieces)
        )

    @classmethod
    def from_rank_file(cls, path: str) -> Self:
        """Load a vocabulary from a file with one base64-encoded piece and its rank per line."""
        with open(path, "rb") as rank_file:
            return cls(
                base64.b64decode(line.split()[0]) for line in rank_file if line.strip()
            )

    def __len__(self) -> int:
        return len(self.lengths)

    def scaled(self, probabilities: np.ndarray) -> np.ndarray:
        """Convert probabilities indexed by (piece, model) to ``Lattice`` weights. Pieces must be sorted bytewise."""
        return (
            np.maximum(probabilities, MIN_PROBABILITY)
            * _BYTE_SCALE ** self.lengths[:, None]
        )


class Lattice:
    """Segmentation lattice for a batch of words, with one node per byte boundary and one edge per matching piece."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = flatten_bytes(words)
        self._sizes = np.diff(offsets)
        self._firsts = offsets[:-1] + np.arange(len(words))
        self._lasts = self._firsts + self._sizes
        self._nodes = len(data) + len(words)
        word_idx, pos_in_word = expand_run_lengths(self._sizes)
        remaining_bytes = self._sizes[word_idx] - pos_in_word

        starts, pieces = [], []
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int64)
        while len(start):
            node = vocabulary.steps.get_indexer(node * 256 + data[start + len(starts)])
            piece = np.where(node > 0, vocabulary.piece_at_node[node], -1)
            starts.append(start[piece >= 0])
            pieces.append(piece[piece >= 0])
            can_extend = (node > 0) & (remaining_bytes[start] > len(starts))
            start, node = start[can_extend], node[can_extend]
        start = np.concatenate(starts)
        piece = np.concatenate(pieces)

        # Edges with the same end position and length belong to different words, so they can be processed as a batch.
        length = vocabulary.lengths[piece]
        batch_key = (
            (pos_in_word[start] + length) * (MAX_WORD_BYTES + 1) + length
        ).astype(np.uint16)
        order = np.argsort(batch_key, kind="stable")
        start, self._pieces = start[order], piece[order]
        self._words = word_idx[start]
        self._starts = start + self._words
        self._ends = self._starts + length[order]
        split_points = np.flatnonzero(np.diff(batch_key[order])) + 1
        self._turns = [
            slice(*bounds)
            for bounds in pairwise([0, *split_points.tolist(), len(order)])
        ]

    def log_likelihoods(self, weights: np.ndarray) -> np.ndarray:
        """Return log-likelihoods indexed by (word, model), marginalised over all segmentations."""
        totals = self._sweep(
            weights, self._firsts, self._turns, self._starts, self._ends
        )[self._lasts]
        return np.log(totals) - np.log(_BYTE_SCALE) * self._sizes[:, None]

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under a single model, weighted by ``word_counts``."""
        forward = self._sweep(
            weights, self._firsts, self._turns, self._starts, self._ends
        )
        backward = self._sweep(
            weights, self._lasts, self._turns[::-1], self._ends, self._starts
        )
        edge_scores = (
            forward[self._starts] * weights[self._pieces] * backward[self._ends]
        )
        posteriors = edge_scores / forward[self._lasts][self._words]
        return np.bincount(
            self._pieces, posteriors * word_counts[self._words], len(weights)
        )

    def _sweep(
        self,
        weights: np.ndarray,
        start_nodes: np.ndarray,
        edge_batches: list[slice],
        src: np.ndarray,
        dst: np.ndarray,
    ) -> np.ndarray:
        sums = np.zeros((self._nodes, *weights.shape[1:]))
        sums[start_nodes] = 1
        for batch in edge_batches:
            incoming = sums.take(src[batch], axis=0) * weights.take(
                self._pieces[batch], axis=0
            )
            sums[dst[batch]] = sums.take(dst[batch], axis=0) + incoming
        return sums
