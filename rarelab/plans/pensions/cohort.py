"""Jobs that build and export the labelled cohort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.operators.balance import class_subsets
from rarelab.operators.ordering import with_position
from rarelab.plans.pensions.portfolio import Portfolio
from rarelab.plans.pensions.schema import (
    CLIENT_KEY,
    HOLDER,
    LABEL,
    NAME_FLAG,
    PII_COLUMNS,
    PRIVATE_COLUMNS,
    RELATIONS,
    ROW_IDS,
)
from rarelab.sources.csv_files import read_csv, write_csv
from rarelab.sources.folders import new_scratch_path, write_partitions


def pension_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    relation: str = "key",
    drop: Sequence[str] = PII_COLUMNS,
) -> DataFrame:
    """Join payroll to all matching client versions, drop PII, and add the name match flag and death label."""
    return Portfolio.from_folder(spark, data_dir, relation).cohort(drop)


def build_four_key_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort using a composite join key of client key, policy, household and scheme."""
    join_keys = [pair.fact for pair in RELATIONS["payroll"]]
    cohort = pension_cohort(spark, data_dir, relation="payroll")
    return cohort.select(*ROW_IDS, *join_keys, HOLDER, "branch", NAME_FLAG, LABEL)


def build_client_number_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cohort by joining on the business client number. ``client_key`` comes from the client table."""
    cohort = pension_cohort(spark, data_dir, relation="client")
    return cohort.select(
        *ROW_IDS, "client_no", "client_id", CLIENT_KEY, "branch", NAME_FLAG, LABEL
    )


def cohort_class_subsets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Save deaths and other rows as the tables ``<output>/subset=positive`` and ``<output>/subset=negative``.

    Both have all cohort columns. Returns the ids, amount and label of their rows.
    """
    subsets = class_subsets(pension_cohort(spark, data_dir), LABEL)
    saved = write_partitions(
        spark, subsets, output or new_scratch_path(spark, "cohort-classes"), "subset"
    )
    return saved.select("subset", *ROW_IDS, CLIENT_KEY, "gross_amount", LABEL)


def cohort_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cohort row a ``position`` in client key order, so that a client's rows are consecutive."""
    cohort = pension_cohort(spark, data_dir).select(*ROW_IDS, CLIENT_KEY, LABEL)
    return with_position(cohort, [F.asc_nulls_first(CLIENT_KEY), *ROW_IDS])


def cohort_csv_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the cohort as CSV with a header for downstream jobs, and return the data read back from it."""
    cohort = pension_cohort(spark, data_dir, drop=PRIVATE_COLUMNS)
    output = output or new_scratch_path(spark, "cohort-csv")
    write_csv(cohort, output, single_file=single_file)
    return read_csv(spark, output, cohort.schema)
