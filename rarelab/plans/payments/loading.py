"""Ingest raw payment files into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelab.operators.ingest import ACCEPTED, STATUSES, load_new_lines, parse_lines
from rarelab.operators.rows import distinct_with_counts, tagged_union
from rarelab.plans.payments.schema import COLUMN_TYPES, LABEL, SCHEMA
from rarelab.sources.folders import new_scratch_path
from rarelab.sources.tables import read_table


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate each line. Any invalid field rejects the whole record, since it is a financial transaction."""
    return parse_lines(lines, StructType.fromDDL(SCHEMA))


def payment_csv_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load raw payment lines into a typed table and quarantine invalid records.

    Returns the typed table. The load is incremental: a rerun with the same ``output`` appends only new lines.
    """
    lines_df = read_table(spark, data_dir, "payment_lines")
    output = output or new_scratch_path(spark, "payment-load")
    return load_new_lines(lines_df, parse_payment_lines, list(COLUMN_TYPES), output)


def payment_csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total lines, lines by parse status and accepted fraud records for each source file."""
    status = F.col("status")
    return (
        parse_payment_lines(read_table(spark, data_dir, "payment_lines"))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            *(F.count_if(status == name).alias(f"n_{name}") for name in STATUSES),
            F.count_if((status == ACCEPTED) & (F.col(LABEL) == 1)).alias("n_positive"),
        )
    )


def payment_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union historical payments (``g_id`` 0) with accepted incoming payments (``g_id`` 1), keeping duplicates."""
    parsed_df = parse_payment_lines(read_table(spark, data_dir, "payment_lines"))
    accepted_df = parsed_df.filter(F.col("status") == ACCEPTED).select(*COLUMN_TYPES)
    return tagged_union([read_table(spark, data_dir, "payments"), accepted_df])


def payment_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments and count occurrences. Payments have no primary key, so all columns are compared."""
    return distinct_with_counts(read_table(spark, data_dir, "payments"))
