"""Training sets built from the pension tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rarelab.operators.training import (
    TrainingSet,
    assemble_by_position,
    mixed_training_set,
)
from rarelab.plans.pensions.portfolio import Portfolio, label_deaths
from rarelab.plans.pensions.schema import FEATURES, LABEL, ROW_IDS
from rarelab.sources.tables import read_table

# Numeric payroll columns that are rarely null.
PAYROLL_NUMERIC_FEATURES = (
    "household_seq",
    "gross_amount",
    "deductions",
    "index_factor",
    "months_unverified",
)


def build_cohort_features(
    spark: SparkSession, data_dir: str, keep: Sequence[str] = ROW_IDS
) -> TrainingSet:
    """Build imputed mortality model features for the full cohort, materialized so that the join runs only once."""
    cohort = Portfolio.from_folder(spark, data_dir).cohort()
    return mixed_training_set(cohort, FEATURES, LABEL, keep=keep, store=True)


def cohort_weighted_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a feature array, death label and balanced class weight for each cohort row.

    Feature names are stored in the array column's metadata.
    """
    return (
        build_cohort_features(spark, data_dir)
        .encode()
        .assemble(*ROW_IDS, weighted=True)
    )


def positional_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training set from the numeric payroll columns only, without joins, imputation or encoding."""
    payroll = label_deaths(read_table(spark, data_dir, "pension_payroll"))
    return assemble_by_position(payroll.select(*PAYROLL_NUMERIC_FEATURES, LABEL))
