"""Binary quantization for unbiased inner product estimation (Gao and Long, SIGMOD 2024).

A vector is padded, randomly rotated and quantized to its sign bits. Its *correction factor* is its
inner product with the normalized sign vector. Rotating the signs back and dividing by the factor
reconstructs the vector up to a zero-mean orthogonal error, whose variance is determined by the
factor. Each vector is encoded under two independent rotations. The first code of one vector and the
second code of another have independent errors, so their inner product is unbiased even though both
are quantized.
"""

import math

import numpy as np

_MIN_BITS = 256


class BinaryQuantizer:
    """Encodes fixed-dimension unit vectors as a ``record`` of two sign arrays and two factors."""

    def __init__(self, dimension: int, seed: int):
        self.dimension = dimension
        self.bits = max(_MIN_BITS, 64 * math.ceil(dimension / 64))
        self.record = np.dtype(
            [("signs", "u1", (2, self.bits // 8)), ("factors", "<f4", 2)]
        )
        gaussian = np.random.default_rng(seed).standard_normal(
            (2, self.bits, dimension)
        )
        self._rotations = np.linalg.qr(gaussian)[0].astype(np.float32)

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        codes = np.empty(len(unit_vectors), self.record)
        for rotation_idx, rotation in enumerate(self._rotations):
            rotated = unit_vectors @ rotation.T
            codes["signs"][:, rotation_idx] = np.packbits(rotated > 0, axis=1)
            codes["factors"][:, rotation_idx] = np.abs(rotated).sum(axis=1) / math.sqrt(
                self.bits
            )
        return codes

    def signs(self, codes: np.ndarray) -> np.ndarray:
        """Unpack the ``2 * bits`` sign bits of each code into 0s and 1s."""
        return np.unpackbits(codes["signs"], axis=2).reshape(len(codes), 2 * self.bits)

    def decode(
        self, codes: np.ndarray, rotation_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return an unbiased estimate of each vector and its per-direction error variance."""
        factors = codes["factors"][:, rotation_idx]
        signs = (
            np.unpackbits(codes["signs"][:, rotation_idx], axis=1) * np.float32(2) - 1
        )
        decoded = (
            signs
            @ self._rotations[rotation_idx]
            / (factors[:, None] * math.sqrt(self.bits))
        )
        return decoded, (factors**-2 - 1).clip(0) / (self.bits - 1)

    def may_reach(
        self, left: np.ndarray, right: np.ndarray, threshold: float, deviations: float
    ) -> np.ndarray:
        """Return a mask of the left/right pairs whose cosine similarity may reach ``threshold``.

        Tests an upper confidence bound ``deviations`` standard errors above the estimate, using the
        standard error of a pair exactly at ``threshold``. More similar pairs have a higher mean and
        a smaller error.
        """
        (x, x_variance), (y, y_variance) = self.decode(left, 0), self.decode(right, 1)

        def margin(a: np.ndarray, b: np.ndarray) -> np.ndarray:
            return deviations * np.sqrt(
                (a + b) * (1 - threshold**2) + self.dimension * a * b
            )

        estimates = x @ y.T
        max_margin = margin(x_variance.max(initial=0), y_variance.max(initial=0))
        is_candidate = estimates >= threshold - max_margin
        i, j = np.divmod(np.flatnonzero(is_candidate), len(right))
        is_candidate[i, j] = estimates[i, j] >= threshold - margin(
            x_variance[i], y_variance[j]
        )
        return is_candidate
