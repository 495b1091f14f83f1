"""Deterministic range partitioning. Spark's own sampled range boundaries can vary between runs."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.functions.draws import deterministic_uniform

SAMPLED_KEYS_PER_RANGE = 64


def range_bounds(
    df: DataFrame, keys: Sequence[str], n_ranges: int, weight: Column | None = None
) -> list[tuple]:
    """Return inclusive upper bounds for all but the last of at most ``n_ranges`` ranges of roughly equal weight.

    Bounds are existing keys sampled by hash, so they do not depend on row order or partitioning.
    About ``SAMPLED_KEYS_PER_RANGE`` keys per range are collected to the driver. Keys must not be null.
    """
    weight = F.lit(1) if weight is None else weight
    sample_rate = (
        SAMPLED_KEYS_PER_RANGE * n_ranges / (df.agg(F.sum(weight)).first()[0] or 1)
    )
    sample_df = (
        df.filter(deterministic_uniform("range", 0, keys) < weight * sample_rate)
        .select(*map(column, keys))
        .distinct()
    )
    sorted_keys = sorted(map(tuple, sample_df.collect()))
    return sorted(
        {
            sorted_keys[len(sorted_keys) * i // n_ranges]
            for i in range(1, n_ranges)
            if sorted_keys
        }
    )


def range_partition_id(keys: Sequence[str], bounds: list[tuple]) -> Column:
    """Return the range partition id of each row's key, from 0 to ``len(bounds)``."""

    def find_partition_ids(key_structs: pa.Array) -> pa.Array:
        key_tuples = zip(*(field.to_pylist() for field in key_structs.flatten()))
        return pa.array([bisect_left(bounds, key) for key in key_tuples], pa.int32())

    return F.arrow_udf(find_partition_ids, "int")(F.struct(*map(column, keys)))
