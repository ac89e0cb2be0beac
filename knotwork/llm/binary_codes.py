"""Binary quantization of vectors, for estimating inner products with error bounds.

Based on Gao and Long, "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical Error Bound
for Approximate Nearest Neighbor Search", 2024. Each vector is randomly rotated and quantized to its
sign bits. The inner product of that code with the vector itself is stored as a correction factor.
The code's inner product with a query vector, divided by that factor, is then an unbiased estimate.
The query vector is quantized to four bits, with stochastic rounding to keep the estimate unbiased.
A code represents only a vector's direction; its norm is stored separately as ``radius``.
"""

from __future__ import annotations

import math

import numpy as np

_MAX_QUANTIZATION_LEVEL = 15
_MIN_RADIUS = 1e-9
_SCALAR_FIELDS = [("radius", "<f8"), ("factor", "<f4"), ("low", "<f4"), ("step", "<f4")]


def code_dtype(dimension: int) -> np.dtype:
    """Return the structured dtype of an encoded vector. Codes are padded to a multiple of 64 bits."""
    num_bits = 64 * math.ceil(dimension / 64)
    return np.dtype(
        [
            *_SCALAR_FIELDS,
            ("signs", "u1", num_bits // 8),
            ("levels", "u1", num_bits // 2),
        ]
    )


class Quantizer:
    """Quantizes vectors of a fixed dimension using a seeded random rotation."""

    def __init__(self, dimension: int, seed: int) -> None:
        self._type = code_dtype(dimension)
        num_bits = 8 * self._type["signs"].shape[0]
        rng = np.random.default_rng([seed, dimension])
        q, r = np.linalg.qr(rng.standard_normal((num_bits, dimension)))
        self._rotation = (q * np.sign(np.diag(r))).T
        self._dither = rng.random(num_bits)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode vectors as ``code_dtype`` records. Near-zero vectors get an arbitrary direction."""
        is_near_zero = np.linalg.norm(vectors, axis=1, keepdims=True) < _MIN_RADIUS
        vectors = np.where(is_near_zero, _MIN_RADIUS, vectors)
        radius = np.linalg.norm(vectors, axis=1)
        rotated = vectors / radius[:, None] @ self._rotation
        low = rotated.min(axis=1, keepdims=True)
        step = (
            np.maximum(rotated.max(axis=1, keepdims=True) - low, 1e-9)
            / _MAX_QUANTIZATION_LEVEL
        )
        levels = np.minimum(
            (rotated - low) / step + self._dither, _MAX_QUANTIZATION_LEVEL
        ).astype(np.uint8)
        codes = np.empty(len(vectors), self._type)
        codes["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
        codes["radius"], codes["low"], codes["step"] = radius, low[:, 0], step[:, 0]
        codes["signs"] = np.packbits(rotated > 0, axis=1)
        high_nibbles, low_nibbles = np.hsplit(levels, 2)
        codes["levels"] = high_nibbles << 4 | low_nibbles
        return codes


def estimate_cosines(codes: np.ndarray, query_codes: np.ndarray) -> np.ndarray:
    """Estimate the pairwise cosine similarities between ``codes`` and ``query_codes``."""
    signs = np.unpackbits(codes["signs"], axis=1) * np.float32(2) - 1
    levels = np.hstack(
        (query_codes["levels"] >> 4, query_codes["levels"] & _MAX_QUANTIZATION_LEVEL)
    )
    dequantized = levels * query_codes["step"][:, None] + query_codes["low"][:, None]
    return (
        signs / (math.sqrt(signs.shape[1]) * codes["factor"][:, None])
    ) @ dequantized.T


def cosine_candidate_mask(
    codes: np.ndarray,
    query_codes: np.ndarray,
    threshold: float | np.ndarray,
    z_score: float,
) -> np.ndarray:
    """Flag pairs for exact comparison if their upper confidence bound reaches ``threshold``.

    A code's quantization error is orthogonal to its own vector, so the estimation error scales with
    the sine of the pair's angle. The false negative probability for a pair at or above the
    threshold is at most about ``exp(-z_score**2 / 2)``.
    """
    factor = codes["factor"][:, None]
    num_bits = 8 * codes["signs"].shape[1]
    sine_squared = 1 - np.clip(threshold, 0, 1) ** 2
    variance = (
        np.abs(1 - factor**2) * sine_squared / (num_bits - 1)
        + query_codes["step"] ** 2 / 4
    )
    return (
        estimate_cosines(codes, query_codes) + z_score * np.sqrt(variance) / factor
        >= threshold
    )


def distance_candidate_mask(
    codes: np.ndarray, query_codes: np.ndarray, max_distance: float, z_score: float
) -> np.ndarray:
    """Flag pairs whose Euclidean distance may be within ``max_distance``.

    Uses each pair's norms to convert the distance to a threshold for ``cosine_candidate_mask``.
    """
    norms = codes["radius"][:, None]
    query_norms = query_codes["radius"]
    min_cosine = (norms**2 + query_norms**2 - max_distance**2) / (
        2 * norms * query_norms
    )
    return cosine_candidate_mask(
        codes, query_codes, min_cosine.astype(np.float32), z_score
    )
