"""Deterministic train/test splits and stratified sampling.

Every random value is a hash of the row's key columns, so no shuffle is needed, and the same data and
seed give the same result regardless of row order, cluster or retries. Without ``keys``, the whole
row is the key, so duplicate rows get the same assignment.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.functions.draws import deterministic_uniform
from rarelab.operators.balance import CLASSES, ClassCounts, value_by_class
from rarelab.operators.rows import with_opaque_columns

TRAIN, TEST = SPLITS = ("train", "test")
SAMPLE_ID = "g_id"


def _require_probability(probability: float) -> None:
    if not 0 <= probability <= 1:
        raise ValueError(f"a chance must lie between 0 and 1, not {probability}")


def _with_random_value(
    df: DataFrame, salt: str, seed: int | Column, keys: Sequence[str]
) -> DataFrame:
    return with_opaque_columns(
        df, {"_draw": deterministic_uniform(salt, seed, keys or df.columns)}
    )


def assign_split(random_value: Column, train_fraction: float) -> Column:
    """Map a uniform random value to ``'train'`` or ``'test'``."""
    _require_probability(train_fraction)
    return F.when(random_value < train_fraction, TRAIN).otherwise(TEST)


def with_split(
    df: DataFrame, train_fraction: float, seed: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``split``: ``'train'`` with probability ``train_fraction``, else ``'test'``. Equal keys share a split."""
    random_df = _with_random_value(df, "split", seed, keys)
    return random_df.withColumn(
        "split", assign_split(F.col("_draw"), train_fraction)
    ).drop("_draw")


def train_test_split(
    df: DataFrame, train_fraction: float, seed: int, keys: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Return the train and test DataFrames from :func:`with_split`. Each row appears in exactly one."""
    split_df = with_split(df, train_fraction, seed, keys)
    train_df, test_df = (
        split_df.filter(F.col("split") == split_name).drop("split")
        for split_name in SPLITS
    )
    return train_df, test_df


def stratified_sample(
    df: DataFrame,
    label: str,
    fractions: Mapping[object, float],
    seed: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Sample rows using the fraction for their label, dropping unlisted labels. Supports streaming DataFrames."""
    sampling_rate = F.lit(0.0)
    for label_value, fraction in fractions.items():
        _require_probability(fraction)
        sampling_rate = F.when(column(label) == label_value, float(fraction)).otherwise(
            sampling_rate
        )
    return (
        _with_random_value(df, "sample", seed, keys)
        .filter(F.col("_draw") < sampling_rate)
        .drop("_draw")
    )


def keep_rate(label: str, counts: ClassCounts) -> Column:
    """Return each row's probability of inclusion in a balanced sample, given the class counts."""
    return value_by_class(label, *map(counts.keep_rate, CLASSES))


def in_balanced_sample(
    label: str, counts: ClassCounts, seed: int | Column, keys: Sequence[str]
) -> Column:
    """Return whether the row is in this seed's balanced sample. Both classes are downsampled to the same size."""
    return deterministic_uniform("sample", seed, keys) < keep_rate(label, counts)


def _sample_ids(n_samples: int) -> Column:
    if n_samples < 1:
        raise ValueError(f"there must be at least one sample, not {n_samples}")
    return F.sequence(F.lit(0), F.lit(n_samples - 1))


def balanced_samples(
    df: DataFrame,
    label: str,
    counts: ClassCounts,
    n_samples: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Build the union of the balanced samples for seeds 0 to ``n_samples - 1`` in one pass, tagged by ``g_id``.

    The samples are independent, not disjoint folds: a minority-class row appears in almost all of them.
    """
    exploded_df = df.withColumn(SAMPLE_ID, F.explode(_sample_ids(n_samples)))
    random_df = _with_random_value(
        exploded_df, "sample", F.col(SAMPLE_ID), keys or df.columns
    )
    return random_df.filter(F.col("_draw") < keep_rate(label, counts)).drop("_draw")


def sample_memberships(
    label: str, counts: ClassCounts, n_samples: int, keys: Sequence[str]
) -> Column:
    """Return the IDs of the :func:`balanced_samples` that contain the row, in ascending order."""
    return F.filter(
        _sample_ids(n_samples),
        lambda seed: in_balanced_sample(label, counts, seed, keys),
    )
