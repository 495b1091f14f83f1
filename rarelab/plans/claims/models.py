"""Baseline fraud models for claims: logistic regression, naive Bayes and a decision tree."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.classifiers import (
    CLASSIFIERS,
    LOGISTIC,
    NAIVE_BAYES,
    fit_classifier,
)
from rarelab.operators.coefficients import (
    side_by_side_coefficients,
    signed_coefficients,
)
from rarelab.operators.evaluation import auc_by_split, held_out_auc
from rarelab.operators.features import feature_array
from rarelab.operators.linear import (
    LinearModel,
    fit_logistic,
    fit_naive_bayes,
    margin_or_null,
    thresholded_prediction,
    with_scores,
    drop_negative_features,
)
from rarelab.operators.sampling import TEST, TRAIN
from rarelab.operators.scorer import Scorer
from rarelab.operators.training import RandomSplit
from rarelab.operators.tree import fit_decision_tree
from rarelab.plans.claims.encoding import (
    split_claims_by_cutoff,
    build_claim_training_set,
)
from rarelab.plans.claims.schema import (
    CUTOFF_DATE,
    FILE_SCHEMA,
    LABEL,
    SPLIT_SEED,
    TRAIN_FRACTION,
    UNNAMED_COLUMN,
)
from rarelab.runtime import run_in_parallel
from rarelab.sources.csv_files import read_csv, write_report
from rarelab.sources.folders import freeing_intermediates, resolve_output_path
from rarelab.sources.tables import create_local_df, read_table

log = logging.getLogger(__name__)

# Naive Bayes class thresholds (non-fraud, fraud): fraud is predicted only if it is over ten times as likely.
BAYES_THRESHOLDS = (0.1, 1.0)


def train_claim_model(
    spark: SparkSession,
    csv: str,
    *,
    classifier: str = LOGISTIC,
    seed: int = SPLIT_SEED,
    multiline: bool = False,
) -> DataFrame:
    """Read claims from CSV, fit a fraud model on a 70% training split, and score all labelled claims.

    ``classifier`` is ``logistic``, ``naive_bayes`` or ``tree``. Prints 20 test predictions. Every
    returned row includes the test ROC AUC. Malformed records are counted, logged and dropped.
    """
    claims_df = read_csv(
        spark, csv, FILE_SCHEMA, multiline=multiline, flag_malformed=True
    ).drop(UNNAMED_COLUMN)
    dataset = (
        build_claim_training_set(claims_df, ["policy_number"], store=True)
        .encode()
        .divide(RandomSplit(TRAIN_FRACTION, seed))
    )
    margin = fit_classifier(classifier, dataset)
    test_auc = held_out_auc(dataset, margin)
    log.info("The %s model has a test ROC AUC of %s", classifier, test_auc)

    scored_df = with_scores(dataset.rows, margin)
    if classifier == NAIVE_BAYES:
        scored_df = scored_df.withColumn(
            "prediction", thresholded_prediction(F.col("margin"), BAYES_THRESHOLDS)
        )
    scored_df = scored_df.select(
        "policy_number",
        feature_array(dataset.feature_names),
        "label",
        "split",
        "probability",
        "prediction",
        F.lit(test_auc).cast("double").alias("test_auc"),
    )
    scored_df.filter(F.col("split") == TEST).select(
        "prediction", "label", "features"
    ).show(20)
    return scored_df


def score_newer_claims(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: str = CUTOFF_DATE,
    output: str | None = None,
) -> DataFrame:
    """Train on claims before ``cutoff``, save the model with its category dictionary, and reload it to score the rest."""
    output = resolve_output_path(spark, output, "claim-scorer")
    older_df, newer_df = split_claims_by_cutoff(
        read_table(spark, data_dir, "claims"), cutoff
    )
    output_columns = ["policy_number", "incident_date", "total_claim_amount", LABEL]
    scorer = Scorer.fit(build_claim_training_set(older_df))
    if scorer is None:
        return newer_df.select(
            *output_columns, F.lit(None).cast("double").alias("probability")
        )
    scorer.save(output)
    return (
        Scorer.load(spark, output)
        .score(newer_df)
        .select(*output_columns, "probability")
    )


def _fit_on_all_claims(spark: SparkSession, data_dir: str) -> LinearModel | None:
    return fit_logistic(
        build_claim_training_set(read_table(spark, data_dir, "claims")).encode()
    )


def claim_signed_coefficients(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the claims model's positive coefficients, then its negative ones, and write them to CSV."""
    output = resolve_output_path(spark, output, "claim-coefficients")
    report_df = signed_coefficients(spark, _fit_on_all_claims(spark, data_dir))
    write_report(report_df, output, "position")
    return report_df


def claim_coefficients_side_by_side(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the positive and negative coefficients side by side, largest first, and write them to CSV."""
    output = resolve_output_path(spark, output, "claim-coefficients")
    report_df = side_by_side_coefficients(spark, _fit_on_all_claims(spark, data_dir))
    write_report(report_df, output, "line_no")
    return report_df


def claim_naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes on all labelled claims and return its parameters per class and feature."""
    dataset = drop_negative_features(
        build_claim_training_set(read_table(spark, data_dir, "claims"))
    ).encode()
    model = fit_naive_bayes(dataset)
    schema = "label int, feature string, log_prior double, log_theta double"
    return create_local_df(spark, model.parameters() if model else [], schema)


def claim_naive_bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all labelled claims with naive Bayes, applying ``BAYES_THRESHOLDS`` to predict fraud."""
    id_columns = ["policy_number", "incident_date"]
    dataset = drop_negative_features(
        build_claim_training_set(read_table(spark, data_dir, "claims"), id_columns)
    ).encode()
    model = fit_naive_bayes(dataset)
    scored_df = dataset.rows.filter(F.lit(model is not None)).select(
        *id_columns, "label", margin_or_null(model).alias("log_odds")
    )
    return scored_df.withColumn(
        "prediction", thresholded_prediction(F.col("log_odds"), BAYES_THRESHOLDS)
    )


@freeing_intermediates()
def claim_decision_tree(
    spark: SparkSession, data_dir: str, *, max_depth: int = 5
) -> DataFrame:
    """Fit a decision tree (Gini impurity) on all labelled claims and return it as human-readable rules."""
    return fit_decision_tree(
        build_claim_training_set(read_table(spark, data_dir, "claims")), max_depth
    ).rules(spark)


@freeing_intermediates()
def claim_model_comparison(
    spark: SparkSession, data_dir: str, *, seed: int = SPLIT_SEED
) -> DataFrame:
    """Fit all three baselines on the same 70% training split and compare their test ROC AUC."""
    dataset = (
        build_claim_training_set(read_table(spark, data_dir, "claims"))
        .encode()
        .divide(RandomSplit(TRAIN_FRACTION, seed))
    )
    margins = run_in_parallel(
        spark, lambda classifier: fit_classifier(classifier, dataset), CLASSIFIERS
    )
    aucs = auc_by_split(dataset.side(TEST), dict(zip(CLASSIFIERS, margins)))
    train_counts = dataset.split_counts[TRAIN]
    test_counts = dataset.split_counts[TEST]
    return create_local_df(
        spark,
        [
            (
                name,
                train_counts.n_labelled,
                test_counts.n_labelled,
                test_counts.n_positive,
                aucs.get((name, TEST)),
            )
            for name in CLASSIFIERS
        ],
        "model string, n_train bigint, n_test bigint, n_test_positive bigint, test_auc double",
    )
