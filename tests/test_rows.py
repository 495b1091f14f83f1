"""Tests for row union, ordering and counting operators."""

import math

import pytest
from pyspark.sql import functions as F

from rarelab.operators.ordering import preview, top_per_group, with_position
from rarelab.operators.rows import (
    distinct_with_counts,
    tagged_union,
    with_duplicate_index,
    with_opaque_columns,
)
from rarelab.runtime import session_settings
from rarelab.sources.folders import materialize
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows, physical_plan


@pytest.mark.parametrize("other", ["a bigint, b string", "b string, a int", "a int"])
def test_tagged_union_rejects_mismatched_schemas(spark, other):
    with pytest.raises(ValueError, match="table 1 has the columns"):
        tagged_union(
            [
                create_local_df(spark, [], "a int, b string"),
                create_local_df(spark, [], other),
            ]
        )


def test_distinct_with_counts_deduplicates_nulls_nans_and_signed_zeros(spark):
    df = create_local_df(
        spark,
        [(v,) for v in (None, None, math.nan, -math.nan, 0.0, -0.0, 1.0)],
        "x double",
    )
    assert_same_rows(
        distinct_with_counts(df).collect(),
        [(None, 2), (math.nan, 2), (0.0, 2), (1.0, 1)],
    )


def test_positions_are_consecutive_across_partitions_with_skewed_key(spark):
    df = spark.range(5000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 50 WHEN 1 THEN id % 101 END AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        indexed_df = with_position(df, [F.asc_nulls_first("key"), F.desc("id")])
    assert len(indexed_df.inputFiles()) == 8
    sorted_rows = sorted(
        indexed_df.collect(),
        key=lambda row: (row.key is not None, row.key or 0, -row.id),
    )
    assert [row.position for row in sorted_rows] == list(range(5000))


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_per_group(
        spark.range(100).selectExpr("id", "id % 2 AS parity"),
        ["parity"],
        [F.desc("id")],
        2,
    )
    assert "Partial" in physical_plan(top_df).split("Exchange")[1]
    assert_same_rows(top_df.collect(), [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])


def test_preview_sorts_nulls_last_and_keeps_duplicates(spark):
    df = create_local_df(
        spark, [(None, "a"), (1, None), (1, "b"), (1, "B"), (1, "B")], "n int, s string"
    )
    assert preview(df, 4).collect() == [(1, "B"), (1, "B"), (1, "b"), (1, None)]
    assert preview(df, 2).collect() == [(1, "B"), (1, "B")]
    assert preview(df, 5).collect()[-1] == (None, "a")


def test_opaque_columns_preserve_order_and_support_filter_over_all_columns(spark):
    flat_df = spark.range(3).select(
        *((F.col("id") + n).alias(f"c{n}") for n in range(40))
    )
    wide_df = materialize(flat_df.select(F.struct("*").alias("before"), "*"))
    doubled_df = with_opaque_columns(
        wide_df, {name: 2 * F.col(name) for name in flat_df.columns}
    )
    assert doubled_df.columns == wide_df.columns
    summed_df = with_opaque_columns(
        doubled_df, {"total": sum(map(F.col, flat_df.columns))}
    )
    assert summed_df.where("total = 1640").select(
        "before.c1", "before.c2", "total"
    ).collect() == [(2, 3, 1640)]


def test_duplicate_index_is_consecutive_and_distributes_skewed_rows(spark):
    df = spark.range(150_000).selectExpr("IF(id < 100001, NULL, id div 2) AS x")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        indexed_pdf = (
            with_duplicate_index(df, "copy")
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    hot_key_pdf = indexed_pdf[indexed_pdf.x.isna()]
    assert (
        sorted(hot_key_pdf["copy"]) == list(range(100_001))
        and hot_key_pdf.task.value_counts().max() <= 40_000
    )
    assert (
        len(indexed_pdf.drop_duplicates(["x", "copy"])) == len(indexed_pdf) == 150_000
    )
