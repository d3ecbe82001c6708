"""Binary quantisation of randomly rotated unit vectors, with unbiased cosine estimates (RaBitQ; Gao and Long, 2024).

A vector's *code* holds the signs of its rotated components, which identify a hypercube vertex. Its correction
*factor* is its cosine similarity to that vertex. The cosine of the vertex with a query vector, divided by the factor,
is an unbiased estimate of the cosine of the two vectors. To serve as a query, each vector is also stored as a *probe*:
its rotated components quantised to four bits with stochastic rounding, which is also unbiased.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from tallyhouse.llm._arrays import hash64

_WORD_BITS = 64
_MAX_QUANTIZATION_LEVEL = 15
# Allows for float32 rounding error in an estimate.
_ROUNDING_TOLERANCE = 1e-4


def record_type(dimensions: int) -> np.dtype:
    """Return the structured dtype of an encoded vector. Probe components decode as ``low + level * step``."""
    bits = _code_bits(dimensions)
    fields = [("code", "u1", bits // 8), ("probe", "u1", bits // 2)]
    return np.dtype([("factor", "<f4"), ("low", "<f4"), ("step", "<f4"), *fields])


def encode(
    unit_vectors: np.ndarray, rounding_seeds: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Encode unit vectors as records. ``seed`` selects the rotation; ``rounding_seeds`` has one integer per vector."""
    rotated = unit_vectors @ _random_rotation(unit_vectors.shape[1], seed)
    bits = rotated.shape[1]
    records = np.empty(len(unit_vectors), record_type(unit_vectors.shape[1]))
    low = rotated.min(axis=1, keepdims=True)
    step = np.ptp(rotated, axis=1, keepdims=True) / _MAX_QUANTIZATION_LEVEL
    dither = (
        hash64(hash64(rounding_seeds)[:, None] + np.arange(bits, dtype=np.uint64)) >> 11
    ) / 2.0**53
    levels = np.minimum(
        (rotated - low) / np.maximum(step, 1e-30) + dither, _MAX_QUANTIZATION_LEVEL
    ).astype(np.uint8)
    records["factor"] = np.abs(rotated).sum(axis=1) / math.sqrt(bits)
    records["low"], records["step"] = low[:, 0], step[:, 0]
    records["code"], records["probe"] = (
        np.packbits(rotated > 0, axis=1),
        levels[:, ::2] << 4 | levels[:, 1::2],
    )
    return records


def estimate_cosines(records: np.ndarray, probes: np.ndarray) -> np.ndarray:
    """Estimate the pairwise cosine similarities between ``records`` and ``probes``."""
    signs = np.unpackbits(records["code"], axis=1).astype(np.float32) * 2 - 1
    levels = np.stack(
        [probes["probe"] >> 4, probes["probe"] & _MAX_QUANTIZATION_LEVEL], axis=2
    ).reshape(len(probes), signs.shape[1])
    corrected = signs / (records["factor"] * math.sqrt(signs.shape[1]))[:, None]
    return corrected @ (probes["low"][:, None] + probes["step"][:, None] * levels).T


def may_reach_threshold(
    records: np.ndarray, probes: np.ndarray, threshold: float, risk: float
) -> np.ndarray:
    """Return a mask of the pairs whose upper confidence bound on cosine similarity reaches ``threshold``.

    The false-negative probability per pair is at most ``risk``. Both quantisation errors are sub-Gaussian:
    the code error shrinks as the vectors get closer, and the probe error shrinks with the step size.
    """
    bits = 8 * records["code"].shape[1]
    factor_sq = records["factor"] ** 2
    scale = -2 * math.log(risk) / factor_sq
    code_bound_sq = (
        scale * np.maximum(1 - factor_sq, 0) * (1 - threshold**2) / (bits - 1)
    )
    probe_variance = probes["step"] ** 2 / 4
    gap = np.float32(threshold - _ROUNDING_TOLERANCE) - estimate_cosines(
        records, probes
    )
    # Each row's loosest bound prunes nearly all pairs, so few need a per-pair bound.
    is_candidate = (
        gap <= np.sqrt(code_bound_sq + scale * probe_variance.max(initial=0))[:, None]
    )
    rows, cols = np.nonzero(is_candidate)
    is_candidate[rows, cols] = gap[rows, cols] <= np.sqrt(
        code_bound_sq[rows] + scale[rows] * probe_variance[cols]
    )
    return is_candidate


def _code_bits(dimensions: int) -> int:
    return -(-dimensions // _WORD_BITS) * _WORD_BITS


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample orthonormal rows uniformly. Applying them zero-pads a vector to the code length and rotates it."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).standard_normal(
            (_code_bits(dimensions), dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T
