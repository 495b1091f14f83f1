"""Batch scoring and evaluation for the payment fraud model.

``model`` is a :class:`LinearModel` or the path to a saved model directory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import column, is_finite
from rarelab.operators.linear import LinearModel
from rarelab.operators.ordering import top_per_group
from rarelab.operators.roc import (
    METRIC_NAME,
    best_thresholds,
    binned_roc_auc,
    roc_auc,
    roc_curve,
)
from rarelab.plans.payments.schema import CURRENT_MODEL, FEATURES, LABEL, day_no
from rarelab.sources.folders import new_scratch_path, write_table
from rarelab.sources.tables import create_local_df, read_table


def _score_payments(
    spark: SparkSession, data_dir: str, model: LinearModel | str
) -> DataFrame:
    return LinearModel.resolve(spark, model).score(
        read_table(spark, data_dir, "payments")
    )


def payment_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LinearModel | str = CURRENT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Write every payment with its margin, probability and prediction, which are null if a feature is missing."""
    return write_table(
        _score_payments(spark, data_dir, model),
        output or new_scratch_path(spark, "payment-scores"),
    )


def payment_review_queue(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LinearModel | str = CURRENT_MODEL,
    per_day: int = 20,
) -> DataFrame:
    """Return each day's top ``per_day`` payments by margin, ranked from 1, for analyst review."""
    scored_df = _score_payments(spark, data_dir, model).filter(
        F.col("margin").isNotNull()
    )
    sort_order = [
        F.desc("margin"),
        *map(F.asc_nulls_last, ("name_orig", "name_dest", "step", "amount")),
    ]
    queue_df = top_per_group(
        scored_df.withColumn("day_no", day_no()), ["day_no"], sort_order, per_day
    )
    return queue_df.select(
        "day_no", "position", "step", "name_orig", "name_dest", "amount", "margin"
    )


def payment_roc_auc(
    spark: SparkSession, data_dir: str, *, model: LinearModel | str = CURRENT_MODEL
) -> DataFrame:
    """Compute the model's exact ROC AUC over all labelled, scorable payments."""
    auc_df = roc_auc(_score_payments(spark, data_dir, model), "margin", LABEL)
    return auc_df.select(F.lit(METRIC_NAME).alias("metric"), "*")


def payment_roc_auc_binned(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LinearModel | str = CURRENT_MODEL,
    n_bins: int = 1000,
) -> DataFrame:
    """Approximate ROC AUC from binned scores, to within about ``1 / n_bins`` and with minimal shuffle."""
    auc_df = binned_roc_auc(
        _score_payments(spark, data_dir, model), "margin", LABEL, n_bins=n_bins
    )
    return auc_df.select(F.lit(METRIC_NAME).alias("metric"), "*")


def payment_daily_evaluation(
    spark: SparkSession, data_dir: str, *, model: LinearModel | str = CURRENT_MODEL
) -> DataFrame:
    """Compute the confusion matrix and exact ROC AUC per day to monitor model drift."""
    scored_df = _score_payments(spark, data_dir, model).withColumn("day_no", day_no())
    return roc_auc(scored_df, "margin", LABEL, by=["day_no"], cutoff=0.0).select(
        "day_no",
        "true_positives",
        "false_positives",
        (F.col("n_positive") - F.col("true_positives")).alias("false_negatives"),
        (F.col("n_negative") - F.col("false_positives")).alias("true_negatives"),
        "auc",
    )


def payment_roc_curve(
    spark: SparkSession, data_dir: str, *, score: str = "amount"
) -> DataFrame:
    """Compute the full ROC curve of the ``score`` column, for choosing an alert threshold."""
    return roc_curve(
        read_table(spark, data_dir, "payments").filter(is_finite(column(score))),
        score,
        LABEL,
    )


def payment_alert_thresholds(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LinearModel | str = CURRENT_MODEL,
    budgets: Sequence[float] = (0.001, 0.01, 0.05),
) -> DataFrame:
    """Return the margin threshold and the fraud it detects for each maximum false positive rate in ``budgets``."""
    return best_thresholds(
        _score_payments(spark, data_dir, model), "margin", budgets, LABEL
    )


def payment_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate ROC AUC, as a model baseline and a scale-invariant feature ranking."""
    payments_df = read_table(spark, data_dir, "payments")
    unpivoted_df = payments_df.unpivot(
        LABEL, list(FEATURES), "feature", "value"
    ).filter(is_finite(F.col("value")))
    feature_names_df = create_local_df(
        spark, [(name,) for name in FEATURES], "feature string"
    )
    auc_df = feature_names_df.join(
        roc_auc(unpivoted_df, "value", LABEL, by=["feature"]), "feature", "left"
    )
    return auc_df.fillna(0, ["n_positive", "n_negative"])
