"""Train the logistic regression fraud model for payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.coefficients import term_table
from rarelab.operators.evaluation import auc_by_split, split_report
from rarelab.operators.linear import fit_logistic, margin_or_null
from rarelab.operators.sampling import SPLITS, TRAIN
from rarelab.operators.training import RandomSplit, TrainingSet, numeric_training_set
from rarelab.plans.payments.schema import (
    EXPORT_HEADERS,
    FEATURES,
    LABEL,
    SCHEMA,
    TRAIN_FRACTION,
)
from rarelab.runtime import run_in_parallel
from rarelab.sources.csv_files import read_csv
from rarelab.sources.folders import freeing_intermediates, resolve_output_path
from rarelab.sources.tables import create_local_df, read_table


def _load_training_set(
    spark: SparkSession, data_dir: str, is_train: Column | None = None
) -> TrainingSet:
    return numeric_training_set(
        read_table(spark, data_dir, "payments"), FEATURES, LABEL, split=is_train
    )


@freeing_intermediates()
def train_payment_model(
    spark: SparkSession,
    csv: str,
    *,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    seed: int = 0,
    multiline: bool = False,
) -> DataFrame:
    """Read payments from CSV, fit the fraud model on an 80% training split, and report train and test ROC AUC.

    The header may use the table's column names or those of a raw export. For other schemas, pass
    ``features`` and ``label``; their types are inferred. Malformed records are counted and dropped.
    """
    payments_df = read_csv(
        spark,
        csv,
        SCHEMA,
        rename=EXPORT_HEADERS,
        multiline=multiline,
        flag_malformed=True,
    )
    dataset = numeric_training_set(
        payments_df,
        features,
        label,
        split=RandomSplit(TRAIN_FRACTION, seed),
        store=True,
    )
    return split_report(dataset, margin_or_null(fit_logistic(dataset.side(TRAIN))))


def payment_logistic_fit(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fit the fraud model on all valid payments, save it for the scoring jobs, and return its coefficients."""
    output = resolve_output_path(spark, output, "payment-model")
    model = fit_logistic(_load_training_set(spark, data_dir))
    if model:
        model.save(spark, output)
    return term_table(spark, model)


def payment_weighted_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fraud model with balanced class weights and return its coefficients."""
    return term_table(
        spark, fit_logistic(_load_training_set(spark, data_dir), weighted=True)
    )


def payment_penalty_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
    last_train_step: int = 400,
) -> DataFrame:
    """Compare regularization penalties by train and test ROC AUC on a time-based split."""
    dataset = _load_training_set(
        spark, data_dir, is_train=F.col("step") <= last_train_step
    )
    models = run_in_parallel(
        spark, lambda penalty: fit_logistic(dataset.side(TRAIN), penalty), penalties
    )
    aucs = auc_by_split(dataset, dict(zip(penalties, map(margin_or_null, models))))
    split_sizes = [dataset.split_counts[split].n_labelled for split in SPLITS]
    return create_local_df(
        spark,
        [
            (penalty, *split_sizes, *(aucs.get((penalty, split)) for split in SPLITS))
            for penalty in penalties
        ],
        "penalty double, n_train bigint, n_test bigint, train_auc double, test_auc double",
    )
