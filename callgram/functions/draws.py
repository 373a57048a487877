"""Seeded pseudo-random ordering based on row id, deterministic across partitionings and task retries."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 69


def random_sort_keys(
    salt: str, seed: int = SEED, key: str = "sample_id"
) -> list[Column]:
    """Return sort keys that order rows pseudo-randomly. Different salts give independent orderings."""
    return [F.xxhash64(F.lit(salt), F.lit(seed), key), F.col(key)]


def sort_key_cutoff(sample_size: int, n_rows: int) -> int:
    """Return an upper bound on the hash sort key of the first ``sample_size`` rows (failure probability < 1e-20).

    Without this filter, each of potentially a million input splits would send its top rows to a single task.
    """
    expected_rows = sample_size + 10 * math.isqrt(sample_size) + 100
    return min(2**64 * expected_rows // max(n_rows, 1), 2**64 - 1) - 2**63
