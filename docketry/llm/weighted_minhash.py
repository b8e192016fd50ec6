"""Weighted MinHash by improved consistent weighted sampling (Ioffe, 2010), with LSH banding."""

import numpy as np

from docketry.llm.hashing import BASE, splitmix64_mix

_FEATURE_BATCH_SIZE = 256
_DRAW_BITS = 21


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, num_samples: int
) -> np.ndarray:
    """Return a MinHash signature of length ``num_samples`` for a weighted set of feature hashes.

    Two signatures match at a position with probability equal to the weighted Jaccard similarity.
    Random values are hashes of the feature and the sample index, so none need to be stored.
    """
    seeds = splitmix64_mix(np.arange(1, num_samples + 1, dtype=np.uint64) * BASE)[
        :, None
    ]
    sample_indices = np.arange(num_samples)
    min_values = np.full(num_samples, np.inf, np.float32)
    signature = np.zeros(num_samples, np.uint64)
    for start in range(0, len(features), _FEATURE_BATCH_SIZE):
        batch = slice(start, start + _FEATURE_BATCH_SIZE)
        bits = splitmix64_mix(features[batch] ^ seeds)
        u1, u2, offset = _bits_to_uniforms(bits, 3)
        u3, u4 = _bits_to_uniforms(splitmix64_mix(bits), 2)
        step, scale = -np.log(u1 * u2), -np.log(u3 * u4)

        levels = np.floor(np.log(weights[batch], dtype=np.float32) / step + offset)
        values = np.log(scale) - step * (levels - offset + 1)
        min_indices = values.argmin(axis=1)
        is_new_min = values[sample_indices, min_indices] < min_values
        min_values[is_new_min] = values[sample_indices, min_indices][is_new_min]
        selected_levels = (
            levels[sample_indices, min_indices].astype(np.int64).view(np.uint64)
        )
        signature[is_new_min] = (
            bits[sample_indices, min_indices] + selected_levels * BASE
        )[is_new_min]
    return signature


def compute_band_keys(signature: np.ndarray, num_bands: int) -> np.ndarray:
    """Return one LSH key per band. Two signatures share a key if they match on the entire band."""
    return splitmix64_mix(signature).reshape(num_bands, -1).sum(axis=1).view(np.int64)


def _bits_to_uniforms(bits: np.ndarray, num_draws: int) -> list[np.ndarray]:
    """Extract up to three independent uniform draws in (0, 1) from each 64-bit value."""
    fields = ((bits >> (_DRAW_BITS * i)).astype(np.int32) for i in range(num_draws))
    field_range = 1 << _DRAW_BITS
    return [
        ((field & (field_range - 1)).astype(np.float32) + 0.5) / field_range
        for field in fields
    ]
