"""Tests for deterministic key-based random values, train/test splits and sampling."""

import pytest
from pyspark.sql import functions as F

from rarelab.functions.draws import deterministic_uniform
from rarelab.operators.balance import ClassCounts, count_classes, with_class_weights
from rarelab.operators.sampling import (
    balanced_samples,
    sample_memberships,
    stratified_sample,
    with_split,
)
from rarelab.sources.tables import create_local_df
from tests.checking import assert_near_expectation, assert_same_rows

N = 20_000
COUNTS = ClassCounts(n_negative=18_000, n_positive=1_000, n_unlabelled=1_000)


@pytest.fixture
def rare(spark):
    return spark.range(N).selectExpr(
        "id", "CASE WHEN id % 20 = 0 THEN 1 WHEN id % 20 > 1 THEN 0 END AS y"
    )


@pytest.mark.parametrize(
    "draw",
    [
        lambda df: with_split(df, 0.7, seed=3),
        lambda df: stratified_sample(df, "y", {0: 0.1, 1: 0.9}, seed=3),
        lambda df: balanced_samples(df, "y", COUNTS, 3, ["id"]),
    ],
    ids=["split", "stratified", "balanced"],
)
def test_sampling_is_independent_of_row_order_and_partitioning(rare, draw):
    shuffled_df = rare.repartition(5).sortWithinPartitions(F.desc("id"))
    assert_same_rows(draw(shuffled_df).collect(), draw(rare).collect())


def test_draws_are_uniform_and_independent_across_seeds_and_salts(rare):
    draws = [
        deterministic_uniform(salt, seed, ["id"])
        for salt, seed in [("sample", 0), ("sample", 1), ("split", 0)]
    ]
    bucket_counts = (
        rare.groupBy(*(F.floor(3 * draw) for draw in draws)).count().collect()
    )
    assert len(bucket_counts) == 27
    for row in bucket_counts:
        assert_near_expectation(row["count"], N / 27)


def test_null_position_in_key_affects_draw(spark):
    df = create_local_df(spark, [(1, None), (None, 1), (None, None)], "a int, b int")
    assert (
        df.select(deterministic_uniform("split", 0, ["a", "b"])).distinct().count() == 3
    )


def test_balanced_samples_downsample_both_classes_to_same_expected_size(rare):
    assert count_classes(rare, "y") == COUNTS
    samples_df = balanced_samples(rare, "y", COUNTS, 3, ["id"])
    class_sizes = samples_df.groupBy("g_id", "y").count().collect()
    assert {row[:2] for row in class_sizes} == {
        (sample_id, label) for sample_id in range(3) for label in (0, 1)
    }
    for row in class_sizes:
        assert_near_expectation(row["count"], 1_000 * 18_000 / 19_000)
    memberships_df = rare.withColumn(
        "g_id", F.explode(sample_memberships("y", COUNTS, 3, ["id"]))
    )
    assert_same_rows(memberships_df.collect(), samples_df.collect())


def test_each_class_has_half_of_total_weight(rare):
    weight_by_class = dict(
        with_class_weights(rare, "y").groupBy("y").sum("weight").collect()
    )
    assert weight_by_class == pytest.approx({0: 9_500, 1: 9_500})


def test_wide_table_can_be_aliased_and_filtered_after_split(spark):
    wide_df = (
        spark.range(100)
        .select(*((F.col("id") + n).alias(f"c{n}") for n in range(40)))
        .distinct()
    )
    train_df = with_split(wide_df, 1.0, seed=0).filter("split = 'train'")
    aliased_df = train_df.select(
        "*", *(F.col(name).alias(f"copy_{name}") for name in wide_df.columns)
    )
    assert (
        len(aliased_df.join(spark.range(10), F.col("id") == F.col("copy_c0")).collect())
        == 10
    )


def test_rejects_invalid_sampling_parameters(rare):
    with pytest.raises(ValueError, match="between 0 and 1"):
        with_split(rare, 80, seed=0)
    with pytest.raises(ValueError, match="between 0 and 1"):
        stratified_sample(rare, "y", {1: -0.1}, seed=0)
    with pytest.raises(ValueError, match="at least one sample"):
        balanced_samples(rare, "y", COUNTS, 0)
