"""SetSketch (Ertl, 2021): each register stores the truncated negative log of a minimum of exponential hash values.

The sketch of a union is the register-wise maximum, and the fraction of equal registers approximates the Jaccard
similarity, so the same 16-bit registers support merging, locality-sensitive hashing and estimation.
"""

import numpy as np

from fadeaway.llm.arrays import GOLDEN_GAMMA, mix64, offsets_to_parent_indices

REGISTER_DTYPE = np.dtype("<u2")
# Logarithm base and exponential distribution rate. These values support sets of up to 1e18 elements.
BASE = 1.001
RATE = 20.0


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, num_registers: int
) -> np.ndarray:
    """Compute one row of registers per set of 64-bit hashes. An empty set produces all zeros.

    Each element draws ascending, exponentially spaced points, and each point updates the minimum of a random
    register. Sampling stops once it passes the set's largest minimum, so most elements of a large set draw only once.
    """
    minima = np.full((len(offsets) - 1, num_registers), np.inf)
    set_ids = offsets_to_parent_indices(offsets)
    last_points = np.zeros(len(elements))
    num_draws = 0
    while len(elements):
        draws = np.arange(num_draws, num_draws + num_draws // 2 + 1, dtype=np.uint64)
        random_bits = mix64(draws[:, None] * GOLDEN_GAMMA + elements)
        points = np.log(((random_bits >> 24).astype(float) + 0.5) / 2**40) / (
            -RATE * num_registers
        )
        points[0] += last_points
        np.cumsum(points, axis=0, out=points)
        register_idx = ((random_bits & 2**24 - 1) * num_registers >> 24).view(
            np.int64
        ) + set_ids * num_registers
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1, active]
        num_draws = num_draws + len(draws)
    values = np.floor(1 - np.log(minima) / np.log(BASE))
    return np.clip(values, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge_sketches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the sketch of the union of two sets."""
    return np.maximum(left, right)


def estimate_similarity(
    sketch: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between one set and several others from their sketches and exact sizes.

    This is the maximum likelihood estimate given the joint counts of greater, smaller and equal registers. For a
    base this close to 1, it is the root of a quadratic.
    """
    weight = (size / (size + other_sizes)) ** 2
    other_weight = (other_sizes / (size + other_sizes)) ** 2
    num_greater = np.count_nonzero(sketch > others, axis=1)
    num_smaller = np.count_nonzero(sketch < others, axis=1)
    term = weight * (len(sketch) - num_greater)
    other_term = other_weight * (len(sketch) - num_smaller)
    sqrt_discriminant = np.sqrt(
        (term - other_term) ** 2 + 4 * num_greater * num_smaller * weight * other_weight
    )
    return (term + other_term - sqrt_discriminant) / (
        2 * len(sketch) * np.sqrt(weight * other_weight)
    )
