"""Deterministic, hash-based random values that are independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelab.functions.columns import column

_FRACTION_BITS = 53


def deterministic_uniform(
    salt: str, seed: int | Column, key_columns: Sequence[str]
) -> Column:
    """Return a uniform value in [0, 1) by hashing the salt, the seed and the key columns.

    The result is stable across row order, partitioning and task retries, and rows with equal keys get
    the same value. Different salts give independent values for the same seed, so that a split is not
    correlated with the sampling that precedes it.
    """
    # xxhash64 skips nulls, so (1, null) and (null, 1) would collide without the null flags.
    hash_inputs = [
        expr for key in map(column, key_columns) for expr in (key.isNull(), key)
    ]
    digest = F.xxhash64(F.lit(salt), F.lit(seed).cast("bigint"), *hash_inputs)
    return F.shiftrightunsigned(digest, 64 - _FRACTION_BITS) / float(2**_FRACTION_BITS)
