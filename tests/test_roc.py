"""Tests for ROC metrics against brute-force pairwise reference implementations."""

import math
import random
import sys

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from rarelab.operators.bins import quantile_edges, with_bins
from rarelab.operators.roc import best_thresholds, binned_roc_auc, roc_auc, roc_curve
from rarelab.runtime import session_settings
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows, pairwise_auc

EXTREMES = [
    0.0,
    -0.0,
    5e-324,
    -5e-324,
    sys.float_info.max,
    -sys.float_info.max,
    math.inf,
    -math.inf,
]
rng = random.Random(1)
CASES = {
    "perfect": [(float(n), int(n > 5)) for n in range(10)],
    "reversed": [(float(-n), int(n > 5)) for n in range(10)],
    "all tied": [(1.5, n % 2) for n in range(10)],
    "one class": [(float(n), 0) for n in range(10)],
    "extremes": [(rng.choice(EXTREMES), rng.randrange(2)) for _ in range(600)],
    "hot score": [
        (rng.choice([2.0, rng.gauss(2, 1)]), int(rng.random() < 0.1))
        for _ in range(900)
    ],
    "odd rows": [
        (rng.choice([None, math.nan, 1.0, 2.0]), rng.choice([None, -1, 0, 1, 2]))
        for _ in range(200)
    ],
}


def filter_valid_scores(rows):
    return [
        (score, label)
        for score, label in rows
        if label in (0, 1) and score is not None and not math.isnan(score)
    ]


def test_grouped_auc_matches_pairwise_reference(spark):
    all_rows = [(name, *row) for name, rows in CASES.items() for row in rows]
    expected = []
    for name, rows in CASES.items():
        scores, labels = zip(*filter_valid_scores(rows))
        expected.append(
            (name, labels.count(1), labels.count(0), pairwise_auc(scores, labels))
        )
    scored_df = create_local_df(spark, all_rows, "name string, score double, label int")
    assert_same_rows(roc_auc(scored_df, "score", by=["name"]).collect(), expected)


@pytest.mark.parametrize("name", ["all tied", "extremes", "hot score", "odd rows"])
def test_roc_curve_counts_rows_at_or_above_each_threshold(spark, name):
    rows = filter_valid_scores(CASES[name])

    def count_at_or_above(threshold, target_label):
        return sum(
            score >= threshold and label == target_label for score, label in rows
        )

    n_positive = count_at_or_above(-math.inf, 1)
    n_negative = count_at_or_above(-math.inf, 0)
    points = [
        (score, count_at_or_above(score, 1), count_at_or_above(score, 0))
        for score in dict(rows)
    ]
    expected = [
        (score, tp, fp, tp / n_positive, fp / n_negative) for score, tp, fp in points
    ]
    assert_same_rows(
        roc_curve(
            create_local_df(spark, CASES[name], "score double, label int"), "score"
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("name", CASES)
def test_best_thresholds_are_lowest_scores_within_max_fpr(spark, name):
    rows = filter_valid_scores(CASES[name])
    max_fprs = [0.0, 0.05, 0.3, 0.5, 1.0]
    negatives = [score for score, label in rows if label == 0]
    fpr_by_score = {
        score: sum(neg_score >= score for neg_score in negatives) / len(negatives)
        for score, _ in rows
    }
    expected = []
    for max_fpr in max_fprs:
        if candidates := [
            score for score, fpr in fpr_by_score.items() if fpr <= max_fpr
        ]:
            flagged_labels = [
                label for score, label in rows if score >= min(candidates)
            ]
            expected.append(
                (
                    max_fpr,
                    min(candidates),
                    flagged_labels.count(1),
                    flagged_labels.count(0),
                )
            )
    actual_df = best_thresholds(
        create_local_df(spark, CASES[name], "score double, label int"),
        "score",
        max_fprs,
    )
    assert_same_rows(
        actual_df.select(
            "max_fpr", "threshold", "true_positives", "false_positives"
        ).collect(),
        expected,
    )


def test_auc_matches_spark_ml_after_monotonic_transform(spark):
    scored_df = create_local_df(spark, CASES["hot score"], "score double, label int")
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", numBins=0
    ).evaluate(scored_df)
    assert roc_auc(
        scored_df.withColumn("score", F.exp("score")), "score"
    ).first().auc == pytest.approx(expected)


@pytest.mark.parametrize("side", [-1, 1])
def test_binned_auc_separates_rare_positives_from_adjacent_frequent_score(spark, side):
    score_expr = f"CASE WHEN id < 10 THEN {side}e-9 WHEN id % 3 = 0 THEN 0 ELSE id - 15000.5 END AS score"
    scored_df = spark.range(30_000).selectExpr(score_expr, "int(id < 10) AS label")
    exact_auc = roc_auc(scored_df, "score").first().auc
    assert binned_roc_auc(scored_df, "score").first().auc == pytest.approx(
        exact_auc, abs=0.0011
    )


def test_quantile_bins_are_balanced_for_tightly_clustered_scores(spark):
    df = spark.range(20_000).selectExpr("IF(id = 0, -1e300, 1e9 + id * 1e-6) AS value")
    binned_df = with_bins(df, quantile_edges(df, ["value"], 20), ["bin"])
    bin_sizes = [row["count"] for row in binned_df.groupBy("bin").count().collect()]
    assert len(bin_sizes) == 20 and max(bin_sizes) < 1300


def test_auc_is_exact_with_many_shuffle_partitions(spark):
    scored_df = spark.range(300_000).selectExpr(
        "double(id) AS score", "int(id % 3 = 2) AS label"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        auc = roc_auc(scored_df, "score").first().auc
    # The k-th of the 100,000 positives ranks above 2k of the 200,000 negatives.
    assert auc == pytest.approx(100_001 / 200_000, abs=1e-12)
