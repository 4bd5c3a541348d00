"""Seeded, partition-independent hashing for sampling and reordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns.

    It depends only on the values, never on partitioning or row order, so a
    sample or permutation built on it is the same on any cluster layout.
    """
    return F.xxhash64(F.lit(int(seed)), *cols)
