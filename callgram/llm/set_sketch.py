"""SetSketch (Ertl, 2021): a set summary that is mergeable like HyperLogLog and locality-sensitive like MinHash.

Each register holds the minimum of one exponentially distributed hash over the set, quantised on a logarithmic scale:
``floor(1 - log_BASE(minimum))``. With the base used here, 16 bits are almost as accurate as full-precision minima.
"""

import math
from functools import cache
from typing import NamedTuple

import numpy as np

N_REGISTERS = 256
REGISTER_DTYPE = np.dtype("<u2")
BASE = 1.001
RATE = 20.0


def sketch(hashes: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Compute one row of registers per set of 64-bit element hashes. Duplicates have no effect; an empty set gives zeros."""
    elements = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = np.random.default_rng(seed).integers(
        0, 2**32, N_REGISTERS, np.uint32
    ) | np.uint32(1)
    non_empty = np.flatnonzero(np.diff(offsets))
    starts = offsets[non_empty]
    permuted = np.empty_like(elements)
    min_hashes = np.empty((N_REGISTERS, len(non_empty)), np.uint32)
    for multiplier, minima in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts, out=minima
        )

    exponential = -np.log1p(min_hashes.T / -(2.0**32)) / RATE
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), REGISTER_DTYPE)
    registers[non_empty] = np.clip(
        np.floor(1 - np.log(exponential) / math.log(BASE)),
        0,
        np.iinfo(REGISTER_DTYPE).max,
    )
    return registers


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_cardinality(registers: np.ndarray) -> np.ndarray:
    """Estimate the number of distinct elements in each set."""
    return (
        N_REGISTERS
        * (1 - 1 / BASE)
        / (RATE * math.log(BASE) * (BASE ** -registers.astype(float)).sum(axis=-1))
    )


@cache
def banding(similarity: float, miss: float) -> tuple[int, int]:
    """Return ``(width, n_bands)`` for the widest LSH bands with a false-negative rate of at most ``miss`` at ``similarity``."""
    for width in range(N_REGISTERS, 0, -1):
        for n_bands in range(1, N_REGISTERS // width + 1):
            if (1 - similarity**width) ** n_bands <= miss:
                return width, n_bands
    raise ValueError(
        f"{N_REGISTERS} registers cannot find a similarity of {similarity} that reliably."
    )


def band_keys(registers: np.ndarray, width: int, n_bands: int) -> np.ndarray:
    """Compute one LSH bucket key per sketch and band. Bands with identical registers get the same key."""
    multipliers = np.cumprod(np.full(width, 2**16 + 3, np.uint64))
    return registers[:, : width * n_bands].reshape(-1, n_bands, width) @ multipliers


class Comparison(NamedTuple):
    """Per pair of sets: the counts of registers where the left is higher and lower, and its fraction of the summed sizes."""

    higher: np.ndarray
    lower: np.ndarray
    share: np.ndarray

    @classmethod
    def of(
        cls,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ) -> "Comparison":
        """Compare the sketches of non-empty sets of known sizes, row by row."""
        higher, lower = (
            np.bitwise_count(np.packbits(a > b, axis=-1))
            for a, b in ((left, right), (right, left))
        )
        return cls(
            higher.sum(axis=-1, dtype=int),
            lower.sum(axis=-1, dtype=int),
            left_size / (left_size + right_size),
        )

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of a Jaccard similarity given the counts of higher, lower and equal registers."""
        u, v = self.share, 1 - self.share
        diff_fractions = u - v * similarity, v - u * similarity
        p_higher, p_lower = (
            -np.log1p(fraction * (1 / BASE - 1)) / math.log(BASE)
            for fraction in diff_fractions
        )
        n_equal = N_REGISTERS - self.higher - self.lower
        outcomes = (
            (self.higher, p_higher),
            (self.lower, p_lower),
            (n_equal, 1 - p_higher - p_lower),
        )
        return sum(
            n * np.log(np.maximum(probability, 1e-300)) for n, probability in outcomes
        )

    def similarity(self) -> np.ndarray:
        """Return the joint maximum-likelihood estimate of the Jaccard similarity, using the closed form for a base near 1."""
        u, v = self.share, 1 - self.share
        left_term = u * u * (N_REGISTERS - self.higher)
        right_term = v * v * (N_REGISTERS - self.lower)
        root = np.sqrt(
            (left_term - right_term) ** 2 + 4 * self.higher * self.lower * (u * v) ** 2
        )
        return (left_term + right_term - root) / (2 * N_REGISTERS * u * v)

    def may_reach(self, threshold: float, miss: float) -> np.ndarray:
        """Return which pairs pass a likelihood-ratio test whose false-negative rate at ``threshold`` is below ``miss``."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(threshold) - self.log_likelihood(estimate)
        return (estimate >= threshold) | (log_ratio >= math.log(miss))
