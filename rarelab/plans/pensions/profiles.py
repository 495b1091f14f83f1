"""Cohort profiling: class balance, completeness and cardinality.

Profiles are computed from per-client-key counts of the two sources, which avoids shuffling the cohort.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rarelab.operators.balance import balance_report
from rarelab.operators.joins import semi_join
from rarelab.operators.profiling import (
    completeness,
    completeness_gap,
    estimate_cardinality,
    most_complete,
)
from rarelab.plans.pensions.portfolio import Portfolio
from rarelab.plans.pensions.schema import CLIENT_ID, LABEL, PRIVATE_COLUMNS, RELATIONS
from rarelab.sources.csv_files import write_report
from rarelab.sources.folders import resolve_output_path, write_table
from rarelab.sources.tables import materialize_report

log = logging.getLogger(__name__)


def cohort_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution, with the sampling rates and weights needed to balance the classes."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    counts = portfolio.class_counts()
    log.info(
        "The cohort has %d columns and %d rows",
        len(portfolio.exported_columns()),
        counts.n_labelled,
    )
    return balance_report(spark, counts).withColumnRenamed("label", LABEL)


def cohort_completeness(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report the completeness of each cohort column, least complete first, and save the report as CSV."""
    output = resolve_output_path(spark, output, "cohort-completeness")
    profile = completeness(Portfolio.from_folder(spark, data_dir).presence())
    report = materialize_report(
        profile.select("feature", "n_null", "present_fraction", "position")
    )
    write_report(report, output, "position")
    return report


def cohort_most_complete_columns(
    spark: SparkSession, data_dir: str, *, share: float = 0.2
) -> DataFrame:
    """Return the top ``share`` of cohort columns, ranked by completeness."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    top_columns = most_complete(
        portfolio.presence(), len(portfolio.exported_columns()), share
    )
    return top_columns.select("feature", "present_fraction", "position")


def cohort_completeness_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's completeness between deaths and other rows to detect label leakage."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    features = [name for name in portfolio.exported_columns() if name != LABEL]
    return completeness_gap(portfolio.presence(by=[LABEL]), LABEL, features)


def cohort_sparse_column_prune(
    spark: SparkSession,
    data_dir: str,
    *,
    max_null_share: float = 0.5,
    output: str | None = None,
) -> DataFrame:
    """Write the cohort without columns whose null fraction exceeds ``max_null_share``, and list those retained."""
    output = resolve_output_path(spark, output, "pruned-cohort")
    portfolio = Portfolio.from_folder(spark, data_dir)
    profile = materialize_report(completeness(portfolio.presence()))
    is_sparse = profile.n_null > max_null_share * profile.n_rows
    sparse_columns = [row.feature for row in profile.filter(is_sparse).collect()]
    log.info("Dropping the sparse columns: %s", ", ".join(sparse_columns) or "none")
    write_table(portfolio.cohort(drop=[*PRIVATE_COLUMNS, *sparse_columns]), output)
    return profile.filter(~is_sparse).select("feature", "n_present", "n_rows")


def cohort_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each string column's cardinality to find those with too many values for categorical encoding."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    exported = portfolio.exported_columns()
    # Join fan-out does not change distinct counts, so sketch each side separately: all payroll and matched clients.
    matched_clients = semi_join(
        portfolio.clients, portfolio.payroll, RELATIONS["key"], fact_id=CLIENT_ID
    )
    client_cardinality, payroll_cardinality = (
        estimate_cardinality(
            df,
            [
                name
                for name, dtype in df.dtypes
                if dtype == "string" and name in exported
            ],
        )
        for df in (matched_clients, portfolio.payroll.drop(*portfolio.clients.columns))
    )
    non_null_counts = completeness(portfolio.presence()).select("feature", "n_present")
    return non_null_counts.join(
        client_cardinality.union(payroll_cardinality), "feature"
    )
