"""Data quality checks on the source tables and their joins, to run before relying on the cohort."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import all_present
from rarelab.operators.joins import anti_join, left_join
from rarelab.operators.matching import join_match_report
from rarelab.plans.pensions.portfolio import Portfolio, label_deaths
from rarelab.plans.pensions.schema import (
    CLIENT_KEY,
    HOLDER,
    INSURED,
    LABEL,
    MARKER,
    NAME_FLAG,
    PAYROLL_ID,
    PRIVATE_COLUMNS,
    RELATIONS,
)
from rarelab.sources.database import DEFAULT_SLICES, Database
from rarelab.sources.tables import create_local_df, table_path

log = logging.getLogger(__name__)


def pension_schema_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns and data types of both sources, and how each column is handled in the cohort."""
    portfolio = Portfolio.from_folder(spark, data_dir)

    def classify_column(name: str, table: DataFrame) -> str:
        if name == CLIENT_KEY:
            return "join_key"
        if table is portfolio.payroll and name in portfolio.clients.columns:
            return "shadowed"
        if name in PRIVATE_COLUMNS:
            return "private"
        return "label_source" if name == MARKER else "kept"

    columns = [
        (table_name, name, position, data_type, classify_column(name, table))
        for table_name, table in (
            ("pension_clients", portfolio.clients),
            ("pension_payroll", portfolio.payroll),
        )
        for position, (name, data_type) in enumerate(table.dtypes)
    ]
    schema = "table_name string, column_name string, position int, data_type string, fate string"
    return create_local_df(spark, columns, schema)


def relation_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payroll-to-client match statistics and the joined row count for each relation."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    return join_match_report(
        portfolio.payroll, portfolio.clients, RELATIONS
    ).withColumnRenamed("n_unused", "n_unused_clients")


def find_unmatched_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payroll rows with no matching client, and the reason, so that they can be fixed upstream."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    unmatched = anti_join(
        label_deaths(portfolio.payroll),
        portfolio.clients,
        RELATIONS["key"],
        fact_id=PAYROLL_ID,
    )
    reason = (
        F.when(F.col(CLIENT_KEY).isNull(), "null_key")
        .otherwise("unknown_key")
        .alias("reason")
    )
    return unmatched.select(
        PAYROLL_ID, CLIENT_KEY, "policy_id", "processed_at", reason, LABEL
    )


def audit_name_mismatches(
    spark: SparkSession,
    clients: str,
    payroll: str,
    *,
    database: Database | None = None,
    relation: str = "key",
    rename: Mapping[str, str] | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Return keys, names and label for cohort rows whose holder and insured names differ or are missing.

    ``clients`` and ``payroll`` are Parquet paths, or table names if ``database`` is given, in which case
    ``slices`` sets the number of read partitions. ``rename`` maps source column names to this library's.
    """
    portfolio = Portfolio.open(
        spark,
        clients,
        payroll,
        database=database,
        relation=relation,
        rename=rename,
        slices=slices,
    )
    cohort = portfolio.cohort(drop=PRIVATE_COLUMNS)
    log.info(
        "Columns before pruning: %s",
        ", ".join(dict.fromkeys(portfolio.clients.columns + portfolio.payroll.columns)),
    )
    log.info("Columns after pruning: %s", ", ".join(cohort.columns))
    join_keys = dict.fromkeys(name for pair in RELATIONS["payroll"] for name in pair)
    return cohort.filter(F.col(NAME_FLAG) == 0).select(
        *join_keys, HOLDER, INSURED, NAME_FLAG, LABEL
    )


def pension_name_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run :func:`audit_name_mismatches` on the pension tables in ``data_dir``."""
    return audit_name_mismatches(
        spark,
        table_path(data_dir, "pension_clients"),
        table_path(data_dir, "pension_payroll"),
    )


def name_match_death_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute death rate and lift by holder/insured name match, to assess whether the flag is predictive.

    Both tables are aggregated by client key and name before the join, which avoids a row-level join.
    """
    portfolio = Portfolio.from_folder(spark, data_dir)
    insured_counts = portfolio.payroll.groupBy(
        CLIENT_KEY, F.col(INSURED).alias("name")
    ).agg(F.count("*").alias("n_rows"), F.count(MARKER).alias("n_positive"))
    holder_groups = portfolio.clients.filter(all_present([CLIENT_KEY, HOLDER])).groupBy(
        CLIENT_KEY, F.col(HOLDER).alias("name")
    )
    counts_by_key = (
        insured_counts.join(
            holder_groups.agg(F.count("*").alias("n_namesakes")),
            [CLIENT_KEY, "name"],
            "left",
        )
        .fillna(0, ["n_namesakes"])
        .groupBy(CLIENT_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in ("n_rows", "n_positive")),
            *(
                F.sum(F.col(name) * F.col("n_namesakes")).alias(f"{name}_equal")
                for name in ("n_rows", "n_positive")
            ),
        )
    )
    totals = portfolio.with_copies(counts_by_key).agg(
        F.sum(F.col("n_rows") * F.col("copies")).alias("all_rows"),
        F.sum(F.col("n_positive") * F.col("copies")).alias("all_positive"),
        F.sum("n_rows_equal").alias("equal_rows"),
        F.sum("n_positive_equal").alias("equal_positive"),
    )

    def count_for_flag(metric: str) -> Column:
        match_count = F.col(f"equal_{metric}")
        return F.when(F.col(NAME_FLAG) == 1, match_count).otherwise(
            F.col(f"all_{metric}") - match_count
        )

    death_rate = F.try_divide(count_for_flag("positive"), count_for_flag("rows"))
    return (
        totals.withColumn(NAME_FLAG, F.explode(F.lit([0, 1])))
        .filter(count_for_flag("rows") > 0)
        .select(
            NAME_FLAG,
            count_for_flag("rows").alias("n_rows"),
            count_for_flag("positive").alias("n_positive"),
            death_rate.alias("death_rate"),
            F.try_divide(death_rate, F.try_divide("all_positive", "all_rows")).alias(
                "lift"
            ),
        )
    )


def client_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's positive and negative cohort rows, and the negatives after the first recorded death."""
    portfolio = Portfolio.from_folder(spark, data_dir)
    payroll = label_deaths(portfolio.payroll).filter(F.col(CLIENT_KEY).isNotNull())
    is_death = F.col(LABEL) == 1
    # Aggregate and join to avoid skew: a per-client window would put a group policy's whole history in one task.
    first_deaths = (
        payroll.filter(is_death)
        .groupBy(CLIENT_KEY)
        .agg(F.min("processed_at").alias("died_at"))
    )
    counts_by_key = (
        left_join(
            payroll, first_deaths, RELATIONS["key"], fact_id=PAYROLL_ID, unique=True
        )
        .groupBy(CLIENT_KEY)
        .agg(
            F.count_if(~is_death).alias("n_negative"),
            F.count_if(is_death).alias("n_positive"),
            F.min("died_at").alias("first_positive_at"),
            F.count_if(~is_death & (F.col("processed_at") > F.col("died_at"))).alias(
                "n_negative_after"
            ),
        )
    )
    cohort_counts = {
        name: F.col(name) * F.col("copies")
        for name in ("n_negative", "n_positive", "n_negative_after")
    }
    return (
        portfolio.with_copies(counts_by_key).withColumns(cohort_counts).drop("copies")
    )
