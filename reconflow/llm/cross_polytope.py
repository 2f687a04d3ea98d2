"""Cross-polytope locality-sensitive hashing (LSH) of unit vectors (Andoni et al., NeurIPS 2015).

Three passes of random sign flips and a fast Hadamard transform approximate a random rotation. A
vector hashes to the nearest signed axis after rotation. Each table concatenates several hashes into
a bucket id. The last hash uses fewer axes if needed, so the number of buckets can be any power of
two.
"""

import numpy as np

_PASSES = 3
# Hadamard passes mix poorly in low dimensions, so short vectors are zero-padded.
_MIN_AXES = 32


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to columns of power-of-two length."""
    num_rows, num_cols = matrix.shape
    matrix = np.ascontiguousarray(matrix * num_rows**-0.5)
    for level in range(num_rows.bit_length() - 1):
        halves = matrix.reshape(num_rows >> level + 1, 2, num_cols << level)
        difference = halves[:, 0] - halves[:, 1]
        halves[:, 0] += halves[:, 1]
        halves[:, 1] = difference
    return matrix


class CrossPolytopeLSH:
    """LSH with ``tables`` independent hash functions, each mapping to ``2 ** bits`` buckets."""

    def __init__(self, dimension: int, tables: int, bits: int, seed: int):
        self.dimension = dimension
        self.tables = tables
        self.bits = bits
        num_axes = max(_MIN_AXES, 1 << (dimension - 1).bit_length())
        full_hashes, extra_bits = divmod(bits, num_axes.bit_length())
        self._hash_bits = [num_axes.bit_length()] * full_hashes + [extra_bits] * bool(
            extra_bits
        )
        shape = tables, len(self._hash_bits), _PASSES, num_axes, 1
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    def buckets(self, vectors: np.ndarray, table_idx: int) -> np.ndarray:
        """Return the bucket id of each unit vector in the given table."""
        bucket = np.zeros(len(vectors), np.int64)
        for bits, projections in self._nearness(vectors, table_idx):
            bucket = bucket << bits | projections.argmax(axis=1)
        return bucket

    def probes(
        self, vectors: np.ndarray, table_idx: int, num_probes: int
    ) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to hold each unit vector's neighbours.

        Buckets are ordered best first. The cost of an axis is the squared gap between its
        projection and the largest projection, and a bucket's cost is the sum over its hashes. The
        i-th best prefix combined with the j-th best axis can rank in the top ``num_probes`` only if
        ``i * j <= num_probes``, so all other combinations are pruned.
        """
        cost = np.zeros((len(vectors), 1), np.float32)
        bucket = np.zeros((len(vectors), 1), np.int64)
        for bits, projections in self._nearness(vectors, table_idx):
            top_axes = np.argsort(-projections, axis=1, kind="stable")[:, :num_probes]
            projections = np.take_along_axis(projections, top_axes, axis=1)
            rank_products = np.outer(
                np.arange(cost.shape[1]) + 1, np.arange(top_axes.shape[1]) + 1
            )
            i, j = np.nonzero(rank_products <= num_probes)
            total_cost = cost[:, i] + (projections[:, :1] - projections[:, j]) ** 2
            best_idx = np.argsort(total_cost, axis=1, kind="stable")[:, :num_probes]
            cost = np.take_along_axis(total_cost, best_idx, axis=1)
            bucket = np.take_along_axis(
                bucket[:, i] << bits | top_axes[:, j], best_idx, axis=1
            )
        return bucket

    def _nearness(self, vectors: np.ndarray, table_idx: int):
        """Yield the bit width and the vectors' signed-axis projections for each hash in a table."""
        padded = np.zeros((self._signs.shape[3], len(vectors)), np.float32)
        padded[: self.dimension] = vectors.T
        for bits, passes in zip(self._hash_bits, self._signs[table_idx]):
            rotated = padded
            for signs in passes:
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << bits - 1].T
            yield bits, np.hstack([projections, -projections])
