"""Tests that results are deterministic when partitions are recomputed, e.g. after executor loss."""

import pytest

from rarelab.operators.dictionary import CategoryDictionary
from rarelab.operators.joins import JoinKeyPair, left_join
from rarelab.operators.roc import roc_curve
from rarelab.operators.sampling import with_split
from rarelab.runtime import session_settings
from tests.checking import assert_same_rows


def simulate_shuffle_loss(spark):
    """Unregister all shuffle output to force Spark to recompute it."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    for shuffle_id in tracker.shuffleStatuses().keys().mkString(" ").split():
        if tracker.containsShuffle(int(shuffle_id)):
            tracker.unregisterAllMapAndMergeOutput(int(shuffle_id))


def salted_join(rows):
    return left_join(
        rows,
        rows.selectExpr("id AS key", "-id AS partner"),
        [JoinKeyPair("key", "key")],
    )


def long_dictionary(rows):
    return CategoryDictionary.learn(rows, ["key"]).entries.repartition(8, "category")


@pytest.mark.parametrize(
    "operation",
    [
        salted_join,
        long_dictionary,
        lambda rows: roc_curve(rows, "key"),
        lambda rows: with_split(rows, 0.5, seed=0),
    ],
    ids=["join", "dictionary", "curve", "split"],
)
def test_partial_recomputation_after_shuffle_loss_is_deterministic(
    spark, no_broadcast, operation
):
    input_df = spark.range(6000).selectExpr(
        "id", "IF(id % 3 = 0, 7, id) AS key", "int(id % 10 = 0) AS label"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_rdd = operation(input_df.repartition(8, "id")).rdd
        expected = result_rdd.collect()
        partition_ids = list(range(result_rdd.getNumPartitions()))
        original_rows = spark.sparkContext.runJob(result_rdd, list, partition_ids[::2])
        simulate_shuffle_loss(spark)
        recomputed_rows = spark.sparkContext.runJob(
            result_rdd, list, partition_ids[1::2]
        )
    assert original_rows and recomputed_rows
    assert_same_rows(original_rows + recomputed_rows, expected)
