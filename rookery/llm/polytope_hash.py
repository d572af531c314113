"""Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

Each hash applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A bucket id
concatenates several such hashes; the last one uses only as many axes as the target bucket count requires.
"""

import numpy as np

from rookery.llm.texts import expand_run_lengths

_ROTATION_STEPS = 3


class PolytopeHash:
    """LSH family of ``tables`` independent tables with 2 ** ``bits`` buckets each. Bucket ids are unique across tables."""

    def __init__(self, dimension: int, bits: int, tables: int, seed: int):
        self.dimension = dimension
        self.bits = bits
        self.tables = tables
        bits_per_hash = max(dimension - 1, 1).bit_length() + 1
        self._axes = [
            1 << (min(bits_per_hash, bits - used_bits) - 1)
            for used_bits in range(0, bits, bits_per_hash)
        ]
        shape = _ROTATION_STEPS, 1 << (bits_per_hash - 1), len(self._axes), tables, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` nearest buckets per vector and table, starting with the vector's own bucket."""
        rotated = self.rotate(vectors)
        buckets = np.zeros((len(vectors), self.tables, 1), np.int64)
        scores = np.zeros(buckets.shape, np.float32)
        for coordinates, num_axes in zip(rotated, self._axes):
            projections = np.concatenate(
                [coordinates[..., :num_axes], -coordinates[..., :num_axes]], axis=-1
            )
            nearest_axes = (
                np.argsort(-projections, axis=-1, kind="stable")
                if num_probes > 1
                else projections.argmax(-1, keepdims=True)
            )
            # The i-th best bucket prefix and the j-th best axis can rank in the top num_probes only if i * j <= num_probes.
            prefix_idx, axis_idx = expand_run_lengths(
                np.minimum(
                    num_probes // np.arange(1, buckets.shape[-1] + 1), 2 * num_axes
                )
            )
            scores = scores[..., prefix_idx] + np.take_along_axis(
                projections, nearest_axes[..., axis_idx], axis=-1
            )
            buckets = (
                buckets[..., prefix_idx] * 2 * num_axes + nearest_axes[..., axis_idx]
            )
            top_idx = np.argsort(-scores, axis=-1, kind="stable")[..., :num_probes]
            scores, buckets = (
                np.take_along_axis(values, top_idx, axis=-1)
                for values in (scores, buckets)
            )
        return buckets + (np.arange(self.tables) << self.bits)[:, None]

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalise the vectors and apply three rounds of sign flips and Hadamard transforms.

        The result is indexed by (hash, vector, table, coordinate).
        """
        _, padded_dim, num_hashes, tables, _ = self._signs.shape
        values = np.zeros((padded_dim, num_hashes, tables, len(vectors)), np.float32)
        norms = np.linalg.norm(vectors, axis=1).clip(np.finfo(float).tiny)
        values[: self.dimension] = (vectors.T / norms)[:, None, None]
        for signs in self._signs:
            values *= signs / np.float32(np.sqrt(padded_dim))
            for level in range(padded_dim.bit_length() - 1):
                low, high = values.reshape(1 << level, 2, -1).swapaxes(0, 1)
                low[:], high[:] = low + high, low - high
        return values.transpose(1, 3, 2, 0)
