"""Tests for feature roles, categorical encoding and training sets."""

import math
import random
from collections import Counter

import pytest
from pyspark.ml.feature import StringIndexer

from rarelab.operators.dictionary import MAX_INLINE_CATEGORIES, CategoryDictionary
from rarelab.operators.features import FeatureRoles, fill_features
from rarelab.operators.training import (
    RandomSplit,
    assemble_by_position,
    mixed_training_set,
    numeric_training_set,
)
from rarelab.sources.tables import create_local_df
from tests.checking import assert_near_expectation, assert_same_rows

MIXED_SCHEMA = (
    "id bigint, `price.Index` double, colour string, new boolean, seen date, y string"
)
MIXED_ROWS = [
    (1, 1.5, "red", True, None, "bad"),
    (2, math.nan, None, None, None, "bad"),
    (3, math.inf, "red", False, None, "good"),
    (4, None, "", True, None, "Bad"),
    (None, 2.0, "", True, None, None),
]


@pytest.fixture
def mixed(spark):
    return create_local_df(spark, MIXED_ROWS, MIXED_SCHEMA)


def test_feature_roles_are_inferred_from_types_and_respect_exclusions(mixed):
    assert FeatureRoles.infer(mixed, "y", ["id", "unknown"]) == FeatureRoles(
        ("colour",), ("price.Index", "new")
    )


def test_fill_features_leaves_ids_and_labels_unchanged(mixed):
    filled = fill_features(mixed, FeatureRoles(("colour",), ("price.Index",))).collect()
    assert [row[1:3] for row in filled] == [
        (1.5, "red"),
        (0.0, "NONE"),
        (math.inf, "red"),
        (0.0, ""),
        (2.0, ""),
    ]
    assert (filled[-1].id, filled[-1].y) == (None, None)


def test_explicit_positive_class_can_be_majority_class(mixed):
    roles = FeatureRoles.infer(mixed, "y", ["id"])
    dataset = mixed_training_set(
        mixed, roles, "y", classes=("good", "bad"), keep=["id"]
    )
    assert dataset.counts.n_unlabelled == 2
    expected = [
        (1, [0.0, 1.5, 1.0], 1, 0.75),
        (2, [1.0, 0.0, 0.0], 1, 0.75),
        (3, [0.0, 0.0, 0.0], 0, 1.5),
    ]
    assert_same_rows(dataset.encode().assemble("id", weighted=True).collect(), expected)
    with pytest.raises(ValueError, match="encode the categories first"):
        dataset.assemble()


def test_numeric_training_sets_parse_string_labels_and_reject_invalid_features(
    spark, mixed
):
    df = create_local_df(
        spark,
        [(1.0, "1"), (2.0, "0"), (3.0, "yes"), (4.0, "0.5"), (None, "1")],
        "x double, y string",
    )
    assert numeric_training_set(df, ["x"], "y").assemble().collect() == [
        ([1.0], 1),
        ([2.0], 0),
    ]
    with pytest.raises(TypeError, match="column colour is string"):
        assemble_by_position(mixed.select("id", "colour", "`price.Index`"))
    with pytest.raises(ValueError, match="rename the feature split"):
        numeric_training_set(df.toDF("split", "y"), ["split"], "y")


def test_duplicate_rows_are_assigned_to_same_split(spark):
    duplicates_df = spark.range(4000).selectExpr("id div 2 AS x", "id div 2 % 2 AS y")
    dataset = numeric_training_set(
        duplicates_df, ["x"], "y", split=RandomSplit(0.7, seed=1)
    )
    assert dataset.rows.select("x", "split").distinct().count() == 2000


def test_heavily_duplicated_row_does_not_skew_split(spark):
    df = spark.range(9000).selectExpr(
        "IF(id < 3000, -1, id) AS x", "int(id > 8000) AS y"
    )
    dataset = numeric_training_set(df, ["x"], "y", split=RandomSplit(0.7, seed=1))
    n_train = dataset.side("train").rows.count()
    n_test = dataset.side("test").rows.count()
    assert (n_train + n_test, n_train) == (
        9000,
        dataset.side("train").counts.n_labelled,
    )
    assert_near_expectation(n_train, 0.7 * 9000, 0.21 * 9000)
    reordered_df = df.repartition(5).sortWithinPartitions("x", ascending=False)
    reordered_dataset = numeric_training_set(
        reordered_df, ["x"], "y", split=RandomSplit(0.7, seed=1), store=True
    )
    assert reordered_dataset.split_counts == dataset.split_counts
    assert_same_rows(reordered_dataset.rows.collect(), dataset.rows.collect())


def test_features_column_name_is_configurable(spark):
    dataset = numeric_training_set(
        spark.range(2).selectExpr("id AS x", "id AS y"), ["x"], "y"
    )
    assert (
        dataset.assemble(features="slots").columns
        == dataset.for_estimator(features="slots").columns
        == ["slots", "label"]
    )


def test_assemble_by_position_logs_dropped_row_count(spark, caplog):
    df = create_local_df(
        spark,
        [(1.0, 0), (None, 1), (math.nan, 1), (2.0, None), (3.0, 1)],
        "x double, y int",
    )
    assert assemble_by_position(df).count() == 2
    assert "3 of 5 rows are not usable" in caplog.text


def test_category_codes_match_string_indexer(spark):
    df = create_local_df(spark, [(value,) for value in "bbaaZc  é"], "c string")
    indexed_df = (
        StringIndexer(inputCol="c", outputCol="code")
        .fit(df)
        .transform(df)
        .select("code")
    )
    assert (
        CategoryDictionary.learn(df, ["c"]).encode(df).collect() == indexed_df.collect()
    )


@pytest.mark.parametrize("threshold", ["no_broadcast", "spark"])
def test_high_and_low_cardinality_columns_are_encoded_consistently(
    spark, request, threshold, output
):
    request.getfixturevalue(threshold)
    rng = random.Random(2)
    schema = "id int, few string, many string, more string"
    edge_cases = [None, "NONE", "", "é", "é", "\uffff", "😀"]
    rows = [
        (
            n,
            rng.choice(edge_cases),
            rng.choice([rng.choice(edge_cases), f"v{rng.randrange(600)}"]),
            f"w{n % 700}",
        )
        for n in range(3000)
    ]
    CategoryDictionary.learn(
        create_local_df(spark, rows, schema), ["few", "many", "more"]
    ).save(output)
    dictionary = CategoryDictionary.load(spark, output)
    assert dictionary.sizes["few"] < MAX_INLINE_CATEGORIES < dictionary.sizes["many"]

    def fill_null(value):
        return "NONE" if value is None else value

    counters = [Counter(fill_null(row[i]) for row in rows) for i in (1, 2, 3)]
    mappings = [
        {
            v: code
            for code, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))
        }
        for counts in counters
    ]
    test_rows = [*rows, (-1, "new", "new", None)]
    expected = [
        (
            row[0],
            *(
                mapping.get(fill_null(v), len(mapping))
                for v, mapping in zip(row[1:], mappings)
            ),
        )
        for row in test_rows
    ]
    encoded_df = dictionary.encode(create_local_df(spark, test_rows, schema))
    assert_same_rows(encoded_df.collect(), expected)
    assert encoded_df.select("id", dictionary.count_unseen().alias("n")).filter(
        "n > 0"
    ).collect() == [(-1, 3)]
