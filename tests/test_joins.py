"""Tests for skew-safe joins and join statistics computed without joining, against a nested-loop reference."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rarelab.operators import joins
from rarelab.operators.joins import (
    JoinKeyPair,
    anti_join,
    hot_keys,
    left_join,
    semi_join,
    bloom_filter_by_key,
)
from rarelab.operators.matching import join_match_report
from rarelab.operators.profiling import completeness, joined_non_null_counts, presence
from rarelab.runtime import session_settings, shuffle_partitions
from rarelab.sources.folders import materialize
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows, physical_plan

PAIRS = [JoinKeyPair("key", "key"), JoinKeyPair("code", "fact_code")]


def generate_rows(n, keys, seed):
    rng = random.Random(seed)
    return [
        (i, rng.choice(keys), rng.choice(["a", "a", "a", "A", "", None]), f"{seed}{i}")
        for i in range(n)
    ]


# Key 1 is hot in the fact table, key 2 in the dimension, key 3 on both sides, and key 4 is hot but unmatched.
FACTS = generate_rows(
    2000, [1] * 20 + [3] * 20 + [4] * 20 + [None] * 10 + list(range(2, 40)), "fact"
)
DIMENSION = generate_rows(
    900, [2] * 30 + [3] * 30 + [None] * 5 + [1] + list(range(20, 50)), "dimension"
)


def partners(fact):
    return [row for row in DIMENSION if None not in fact[1:3] and row[1:3] == fact[1:3]]


@pytest.fixture
def sides(spark):
    fact_df = create_local_df(
        spark, FACTS, "fact_id int, key bigint, fact_code string, shared string"
    )
    return fact_df, create_local_df(
        spark, DIMENSION, "dimension_id int, key int, code string, shared string"
    )


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffled"])
def either_plan(spark, request):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield


@pytest.mark.parametrize(
    "ids", [{}, {"fact_id": "fact_id", "dimension_id": "dimension_id"}]
)
def test_left_join_returns_each_match_and_unmatched_fact_once(sides, either_plan, ids):
    joined_df = left_join(*sides, PAIRS, **ids)
    assert sorted(joined_df.columns) == [
        "code",
        "dimension_id",
        "fact_code",
        "fact_id",
        "key",
        "shared",
    ]
    expected = [
        (*fact[:3], row[0], *row[2:])
        for fact in FACTS
        for row in partners(fact) or [(None,) * 4]
    ]
    assert_same_rows(
        joined_df.select(
            "fact_id", "key", "fact_code", "dimension_id", "code", "shared"
        ).collect(),
        expected,
    )


def test_hot_keys_are_detected_on_both_sides(sides):
    fact_df, dimension_df = sides
    assert {row.key for row in hot_keys(fact_df, ["key", "fact_code"]).collect()} == {
        1,
        3,
        4,
    }
    assert {row.key for row in hot_keys(dimension_df, ["key", "code"]).collect()} == {
        2,
        3,
    }


@pytest.mark.parametrize("stored", [True, False])
@pytest.mark.parametrize(
    "keys",
    [
        [],
        [(None, None)] * 300,
        [row[1:3] for row in FACTS + DIMENSION],
        # A salt bucket holds 200 of these 6,400 rows: key 1 is at the threshold (not hot), key 2 is just above it.
        [(1, "a")] * 200
        + [(2, "")] * 201
        + [(3, "a")] * 999
        + [(3, None)] * 2000
        + [(n, "b") for n in range(3000)],
    ],
    ids=["empty", "null", "odd", "borderline"],
)
def test_hot_keys_match_exact_key_counts(spark, keys, stored):
    df = create_local_df(spark, keys, "key bigint, `the.code` string")
    rows_per_salt = max(
        len(keys) / (joins.SALTS_PER_TASK * shuffle_partitions(spark)),
        joins.MIN_ROWS_PER_SALT,
    )
    key_counts = Counter(key for key in keys if None not in key)
    expected = [
        (*key, math.ceil(n / rows_per_salt))
        for key, n in key_counts.items()
        if n > rows_per_salt
    ]
    assert_same_rows(
        hot_keys(materialize(df) if stored else df, df.columns).collect(), expected
    )


@pytest.mark.parametrize(
    ("key", "expected"), [("IF(id % 5 = 0, 7, id)", [(7, 7)]), ("id", [])]
)
def test_infrequent_keys_are_not_counted_individually_or_cached(
    spark, monkeypatch, key, expected
):
    n_groups = []
    original_hot_keys_by_count = joins.hot_keys_by_count

    def spy_hot_keys_by_count(counts_df, *args):
        assert "InMemoryTableScan" not in physical_plan(counts_df)
        n_groups.append(counts_df.count())
        return original_hot_keys_by_count(counts_df, *args)

    monkeypatch.setattr(joins, "hot_keys_by_count", spy_hot_keys_by_count)
    df = materialize(spark.range(50_000)).selectExpr(f"{key} AS key").filter("key > 0")
    assert hot_keys(df, ["key"]).collect() == expected
    assert sum(n_groups) < 1000


def test_hot_keys_evaluates_computed_input_once_and_unpersists_it(spark):
    n_evaluated = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize([(7,)] * 500, 2).map(
        lambda row: n_evaluated.add(1) or row
    )
    df = spark.createDataFrame(rdd, "key int")
    assert hot_keys(df, ["key"]).collect() == [(7, 5)]
    assert n_evaluated.value == 500
    assert "InMemoryTableScan" not in physical_plan(df.select("key"))


def test_precomputed_hot_keys_skip_detection_scans(spark, sides, no_broadcast):
    fact_df, dimension_df = sides
    precomputed = {"hot_in_facts": hot_keys(fact_df, ["key", "fact_code"])}
    precomputed["hot_in_dimension"] = hot_keys(dimension_df, ["key", "code"])
    failing_dfs = [
        df.repartition(2).filter(F.raise_error(F.rand().cast("string")).isNull())
        for df in sides
    ]
    left_join(*failing_dfs, PAIRS, **precomputed)
    assert_same_rows(
        left_join(*sides, PAIRS, **precomputed).collect(),
        left_join(*sides, PAIRS).collect(),
    )


def test_semi_and_anti_joins_return_matched_and_unmatched_facts(sides, either_plan):
    assert_same_rows(
        semi_join(*sides, PAIRS).collect(), [fact for fact in FACTS if partners(fact)]
    )
    assert_same_rows(
        anti_join(*sides, PAIRS).collect(),
        [fact for fact in FACTS if not partners(fact)],
    )


def test_small_fact_table_prefilters_large_dimension_with_semi_join(spark, sides):
    small_fact_df = create_local_df(spark, FACTS[:20], sides[0].schema)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4kB"}):
        joined_df = left_join(small_fact_df, sides[1], PAIRS).select(
            "fact_id", "dimension_id"
        )
        assert "LeftSemi" in physical_plan(joined_df)
        expected = [
            (fact[0], row[0])
            for fact in FACTS[:20]
            for row in partners(fact) or [(None,)]
        ]
        assert_same_rows(joined_df.collect(), expected)


def test_bloom_filter_is_skipped_for_much_larger_build_side(spark, sides):
    filtered_df = bloom_filter_by_key(
        sides[1], "key", spark.range(1_000_000).toDF("key")
    )
    assert "Exchange" not in physical_plan(filtered_df)
    assert_same_rows(
        filtered_df.collect(), [row for row in DIMENSION if row[1] is not None]
    )


@pytest.mark.parametrize("keys", [[], [None], [2, 2, None, 99]])
@pytest.mark.parametrize("size_is_known", [True, False])
def test_bloom_filter_is_applied_for_build_side_of_small_or_unknown_size(
    spark, sides, keys, size_is_known
):
    keys_df = create_local_df(spark, [(key,) for key in keys], "key bigint")
    if not size_is_known:
        keys_df = spark.createDataFrame(keys_df.rdd, keys_df.schema)
    expected = [row for row in DIMENSION if row[1] is not None and row[1] in keys]
    assert_same_rows(bloom_filter_by_key(sides[1], "key", keys_df).collect(), expected)


def test_hot_and_null_fact_keys_are_spread_across_partitions(spark, no_broadcast):
    fact_df = spark.range(90_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    dimension_df = spark.range(90_000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = left_join(
            fact_df, dimension_df, [JoinKeyPair("key", "key")], fact_id="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 90_000 and max(partition_sizes) < 90_000 / 4


def test_hot_dimension_key_is_spread_across_partitions(spark, no_broadcast):
    fact_df = spark.range(90_000).selectExpr("id AS key")
    dimension_df = spark.range(90_000).selectExpr("id", "IF(id % 3 = 0, 7, id) AS key")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = left_join(
            fact_df, dimension_df, [JoinKeyPair("key", "key")], dimension_id="id"
        )
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 120_000 and max(partition_sizes) < 120_000 / 4


def test_match_report_counts_agree_with_reference_join(sides):
    match_counts = [len(partners(fact)) for fact in FACTS]
    matched_dimension_rows = {row for fact in FACTS for row in partners(fact)}
    expected = (
        "both",
        sum(n >= 1 for n in match_counts),
        sum(n >= 2 for n in match_counts),
        match_counts.count(0),
        sum(match_counts) + match_counts.count(0),
        len(DIMENSION) - len(matched_dimension_rows),
    )
    assert join_match_report(*sides, {"both": PAIRS}).collect() == [expected]


@pytest.mark.parametrize("by", [[], ["fact_code"]])
def test_joined_non_null_counts_match_actual_join(sides, by):
    expected_counts = presence(left_join(*sides, PAIRS), by)
    assert_same_rows(
        completeness(joined_non_null_counts(*sides, PAIRS, by)).collect(),
        completeness(expected_counts).collect(),
    )
