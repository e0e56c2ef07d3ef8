"""Binary vector quantization for unbiased cosine similarity estimates with error bounds.

Based on Gao and Long, "RaBitQ" (2024). A unit vector is randomly rotated and encoded as the sign
bits of the result. The stored correction factor is the cosine between the vector and its code.
Inverting the rotation and dividing by that factor reconstructs the vector plus an orthogonal error
of known norm and uniformly random direction.

Each vector has two codes from independent rotations. The dot product of one vector's decoded first
code and another's decoded second code is an unbiased estimate of their cosine similarity, and
requires neither original vector.
"""

from __future__ import annotations

import math
from itertools import count

import numpy as np

MIN_CODE_BITS = 256


class Codec:
    """Quantizer with two rotations for a fixed dimension. Vectors are zero-padded to ``bits``."""

    def __init__(self, dimensions: int, seed: int) -> None:
        self.dimensions = dimensions
        self.bits = max(MIN_CODE_BITS, -(-dimensions // 8) * 8)
        self._seed = seed
        gaussian = np.random.default_rng([seed, dimensions]).normal(
            size=(2, self.bits, dimensions)
        )
        q, r = np.linalg.qr(gaussian)
        signs = np.sign(np.diagonal(r, axis1=1, axis2=2))
        self._rotations = (q * signs[:, None, :]).astype(np.float32)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bits of both codes and their two correction factors for each row."""
        rotated = (
            unit_rows(vectors).astype(np.float32) @ np.concatenate(self._rotations).T
        )
        factors = np.abs(rotated).reshape(-1, 2, self.bits).sum(axis=2) / math.sqrt(
            self.bits
        )
        return rotated > 0, factors

    def decode(
        self, codes: np.ndarray, factors: np.ndarray, code_index: int
    ) -> np.ndarray:
        """Reconstruct unbiased estimates of the unit vectors from their first or second code."""
        signs = (
            codes[:, code_index * self.bits : (code_index + 1) * self.bits].astype(
                np.float32
            )
            * 2
            - 1
        )
        return (
            signs
            @ self._rotations[code_index]
            / (factors[:, [code_index]] * math.sqrt(self.bits))
        )

    def deviation(
        self, left: np.ndarray, right: np.ndarray, cosine: float
    ) -> np.ndarray:
        """Return the estimates' standard error given both correction factors and the true cosine."""
        left, right = 1 / left**2 - 1, 1 / right**2 - 1
        degrees_of_freedom = self.bits - 1
        cross_term = left * right * (self.dimensions / degrees_of_freedom)
        return np.sqrt(
            ((1 - cosine**2) * (left + right) + cross_term) / degrees_of_freedom
        )

    def buckets(self, codes: np.ndarray, band: int, key_bits: int) -> np.ndarray:
        """Return each code's LSH bucket id from the band's fixed sample of ``key_bits`` random bits."""
        bit_indices = np.random.default_rng([self._seed, band, 1]).permutation(
            2 * self.bits
        )[:key_bits]
        return (codes[:, bit_indices].astype(np.int64) << np.arange(key_bits)).sum(
            axis=1
        )


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def bands_needed(key_bits: int, cosine: float, miss_rate: float) -> int:
    """Return the fewest LSH bands with a false negative rate of at most ``miss_rate`` at ``cosine``.

    Each bit differs with probability angle / pi. All bands sample from the same bits, so the
    probability that a pair shares no bucket is averaged over the Hamming distance distribution.
    """
    bits = 2 * MIN_CODE_BITS
    p_flip = math.acos(cosine) / math.pi
    distances = range(bits + 1)
    distance_probs = [
        math.comb(bits, n) * p_flip**n * (1 - p_flip) ** (bits - n) for n in distances
    ]
    collision_probs = np.array(
        [math.comb(bits - n, key_bits) / math.comb(bits, key_bits) for n in distances]
    )
    return next(
        bands
        for bands in count(1)
        if ((1 - collision_probs) ** bands * distance_probs).sum() <= miss_rate
    )
