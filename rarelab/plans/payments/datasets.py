"""Train/test splitting, stratified sampling and class weighting for payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.balance import class_balance, with_class_weights
from rarelab.operators.sampling import SPLITS, stratified_sample, train_test_split
from rarelab.operators.training import numeric_training_set
from rarelab.plans.payments.schema import FEATURES, LABEL, TRAIN_FRACTION
from rarelab.sources.folders import new_scratch_path, write_partitions
from rarelab.sources.tables import read_table


def payment_train_test_split(
    spark: SparkSession, data_dir: str, *, output: str | None = None, seed: int = 0
) -> DataFrame:
    """Split all payments 80/20 and write the partitions ``<output>/split=train`` and ``<output>/split=test``.

    Returns both partitions with a ``split`` column. Duplicate payments are always assigned to the same split.
    """
    payments_df = read_table(spark, data_dir, "payments")
    split_dfs = dict(zip(SPLITS, train_test_split(payments_df, TRAIN_FRACTION, seed)))
    return write_partitions(
        spark, split_dfs, output or new_scratch_path(spark, "payment-split"), "split"
    )


def payment_stratified_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    honest_rate: float = 0.05,
    fraud_rate: float = 0.9,
    seed: int = 0,
) -> DataFrame:
    """Sample payments at a per-class rate, downsampling the non-fraud class and dropping unlabelled rows."""
    return stratified_sample(
        read_table(spark, data_dir, "payments"),
        LABEL,
        {0: honest_rate, 1: fraud_rate},
        seed,
    )


def payment_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled payments with class weights that give fraud and non-fraud equal total weight."""
    return with_class_weights(read_table(spark, data_dir, "payments"), LABEL)


def payment_training_set(
    spark: SparkSession,
    data_dir: str,
    *,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Return a feature array and a 0/1 label per payment. Incomplete rows are counted, logged and dropped."""
    return numeric_training_set(
        read_table(spark, data_dir, "payments"), features, label
    ).assemble()


def payee_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fraud and non-fraud payments per payee to show where the minority class is concentrated."""
    payments_df = read_table(spark, data_dir, "payments")
    total_fraud_count = payments_df.filter(F.col(LABEL) == 1).agg(F.count("*")).scalar()
    payee_counts_df = class_balance(payments_df, LABEL, by=["name_dest"])
    return payee_counts_df.withColumn(
        "share_of_positives", F.try_divide("n_positive", total_fraud_count)
    )
