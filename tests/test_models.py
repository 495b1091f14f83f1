"""Tests for model fitting, scoring and coefficient reports on small synthetic datasets."""

import math

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from rarelab.operators.coefficients import (
    side_by_side_coefficients,
    signed_coefficients,
)
from rarelab.operators.features import FeatureRoles
from rarelab.operators.linear import (
    LinearModel,
    fit_logistic,
    fit_naive_bayes,
    thresholded_prediction,
)
from rarelab.operators.training import mixed_training_set, numeric_training_set
from rarelab.operators.tree import fit_decision_tree
from rarelab.sources.tables import create_local_df
from tests.checking import fit_newton_logistic

MODEL = LinearModel(
    {"b_b": -2.0, "a_a": -2.0, "zero": 0.0, "priceIndex": 0.5, "small": -0.1}, 1.0
)


def make_training_df(spark, x, y):
    feature_names = [f"x{i}" for i in range(x.shape[1])]
    schema = ", ".join(f"{name} double" for name in [*feature_names, "y"])
    return (
        create_local_df(spark, np.column_stack([x, y]).tolist(), schema),
        feature_names,
    )


@pytest.mark.parametrize("weighted", [False, True])
def test_fit_logistic_handles_constant_duplicate_offset_and_separating_features(
    spark, weighted
):
    rng = np.random.default_rng(0)
    signal = rng.normal(size=400)
    y = (signal + rng.normal(size=400) > 2).astype(int)
    x = np.column_stack(
        [
            signal,
            signal,
            np.full(400, 0.1),
            1e6 + rng.normal(size=400),
            y,
            rng.pareto(1, 400),
        ]
    )
    df, feature_names = make_training_df(spark, x, y)
    model = fit_logistic(
        numeric_training_set(df.repartition(3), feature_names, "y"), weighted=weighted
    )
    expected = fit_newton_logistic(x, y, weighted=weighted)[0]
    assert model.coefficients["x2"] == 0
    assert list(model.coefficients.values()) * x.std(axis=0) == pytest.approx(
        expected * x.std(axis=0), abs=1e-5
    )


def test_probabilities_saturate_and_invalid_rows_get_null_scores(spark):
    df = create_local_df(
        spark, [(1e6,), (-1e6,), (0.0,), (None,), (math.nan,), (math.inf,)], "x double"
    )
    scores = [row[1:] for row in LinearModel({"x": 1.0}, 0.0).score(df).collect()]
    assert (
        scores
        == [(1e6, 1.0, 1), (-1e6, 0.0, 0), (0.0, 0.5, 0)] + [(None, None, None)] * 3
    )


def test_thresholded_naive_bayes_predictions_match_spark_ml(spark):
    rng = np.random.default_rng(1)
    y = rng.integers(2, size=300)
    df, feature_names = make_training_df(
        spark, rng.poisson(np.array([[3, 6], [6, 3]])[y]), y
    )
    dataset = numeric_training_set(df, feature_names, "y")
    assembled_df = dataset.for_estimator()
    expected = (
        NaiveBayes(thresholds=[0.1, 1.0])
        .fit(assembled_df)
        .transform(assembled_df)
        .select("prediction")
        .collect()
    )
    actual = dataset.rows.select(
        thresholded_prediction(fit_naive_bayes(dataset).margin(), (0.1, 1.0))
    ).collect()
    assert actual == expected and len(set(actual)) == 2


def test_tree_groups_categories_by_positive_rate_not_count(spark):
    # Each common category has more positives than a rare one, but a far lower positive rate.
    common = [(f"common{n}", int(i < 5)) for n in range(25) for i in range(100)]
    rare = [(f"rare{n}", 1) for n in range(25) for _ in range(3)]
    df = create_local_df(
        spark, common + rare + [("clean", 0)] * 50, "kind string, y int"
    )
    tree = fit_decision_tree(
        mixed_training_set(df, FeatureRoles(categorical=("kind",)), "y"), max_depth=1
    )
    assert {(node.n_rows, node.n_positive) for node in tree.nodes.values()} == {
        (2625, 200),
        (2550, 125),
        (75, 75),
    }


def test_tree_routes_values_at_or_below_threshold_left(spark):
    df = spark.range(200).selectExpr("id % 10 AS x", "int(id % 10 > 3) AS y")
    tree = fit_decision_tree(numeric_training_set(df, ["x"], "y"))
    assert tree.nodes[1].threshold == 3
    assert df.filter((tree.margin() > 0) != (df.y == 1)).count() == 0


@pytest.mark.parametrize(("rule", "threshold"), [("x > 29701", 29701), ("x <= 17", 17)])
def test_tree_finds_exact_split_in_distribution_tail(spark, rule, threshold):
    df = spark.range(30_000).selectExpr(
        "id AS x", "hash(id) AS noise", "7 AS constant", f"int({rule}) AS y"
    )
    tree = fit_decision_tree(numeric_training_set(df, ["noise", "constant", "x"], "y"))
    assert (len(tree.nodes), tree.nodes[1].feature, tree.nodes[1].threshold) == (
        3,
        "x",
        threshold,
    )


def test_tree_handles_high_cardinality_categorical_feature(spark):
    df = spark.range(300_000).selectExpr(
        "concat('\\'é', id % 150000) AS kind", "int(id % 50 = 0) AS y"
    )
    tree = fit_decision_tree(
        mixed_training_set(df, FeatureRoles(categorical=("kind",)), "y")
    )
    assert (
        len(tree.nodes) == 3
        and df.filter((tree.margin() > 0) != (df.y == 1)).count() == 0
    )


def test_fit_logistic_logs_non_convergence(spark, monkeypatch, caplog):
    dataset = numeric_training_set(
        spark.range(100).selectExpr("id AS x", "int(id % 7 + id > 60) AS y"), ["x"], "y"
    )
    fit_logistic(dataset)
    assert "not converged" not in caplog.text
    monkeypatch.setattr("rarelab.operators.linear.MAX_ITERATIONS", 2)
    fit_logistic(dataset)
    assert "not converged in 2 iterations" in caplog.text


def test_feature_names_must_match_coefficient_count():
    assert LinearModel.named([1.0, 2.0], 0.0).coefficients == {"0": 1.0, "1": 2.0}
    with pytest.raises(ValueError, match="2 coefficients do not match"):
        LinearModel.named([1.0, 2.0], 0.0, ["only"])


def test_signed_report_drops_zeros_and_breaks_ties_by_name(spark):
    expected = [
        ("priceIndex", 0.5, 0),
        ("a_a", -2.0, 1),
        ("b_b", -2.0, 2),
        ("small", -0.1, 3),
    ]
    assert signed_coefficients(spark, MODEL).collect() == expected
    assert signed_coefficients(spark, MODEL, top_n=1).collect() == expected[:2]


def test_side_by_side_report_uses_consecutive_ranks_and_pads_shorter_list(spark):
    assert side_by_side_coefficients(spark, MODEL).collect() == [
        (1, 1, "priceIndex", "+", 0.5, 2, "a a", "-", 2.0),
        (2, None, None, None, None, 3, "b b", "-", 2.0),
        (3, None, None, None, None, 4, "small", "-", 0.1),
    ]
