"""Streaming ingestion, scoring, aggregation and deduplication of payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarelab.functions.columns import quoted
from rarelab.operators.balance import class_balance
from rarelab.operators.ingest import ACCEPTED, route_lines
from rarelab.operators.linear import LinearModel
from rarelab.plans.payments.loading import parse_payment_lines
from rarelab.plans.payments.schema import COLUMN_TYPES, CURRENT_MODEL, LABEL
from rarelab.sources.folders import new_scratch_path
from rarelab.sources.tables import stream_table
from rarelab.streaming.sinks import (
    LARGE_STATE_CONF,
    append_to_tables,
    publish_snapshots,
    read_appended,
    read_latest_snapshot,
)


def load_lines(
    lines: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Parse raw payment lines and route them to the typed ``accepted`` table or to ``quarantine``."""
    parsed = parse_payment_lines(lines)
    columns = list(COLUMN_TYPES)
    return append_to_tables(
        parsed,
        output,
        lambda batch_df: route_lines(batch_df, columns),
        rereads=True,
        every=every,
    )


def raise_alerts(
    payments: DataFrame, model: LinearModel, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Append payments predicted as fraud to ``alerts``, and those with a null prediction to ``unscorable``."""

    def route_predictions(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "alerts": batch_df.filter(F.col("prediction") == 1).drop(
                "margin", "prediction"
            ),
            "unscorable": batch_df.filter(F.col("prediction").isNull()).drop(
                "margin", "probability", "prediction"
            ),
        }

    fraud_or_unscorable = model.score(payments).filter(
        ~F.col("prediction").eqNullSafe(0)
    )
    return append_to_tables(
        fraud_or_unscorable, output, route_predictions, rereads=True, every=every
    )


def count_classes_per_hour(
    payments: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish snapshots of the running class counts and fraud rate per ``step``."""
    return publish_snapshots(
        class_balance(payments, LABEL, by=["step"]), output, every=every
    )


def deduplicate_payments(
    payments: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Append each distinct row to ``payments`` once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation combines
    them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    # In a stream this is the batch's start time, which is checkpointed and therefore stable on replay.
    timestamped = payments.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    distinct_payments = timestamped.groupBy(*map(quoted, payments.columns)).agg(is_new)

    def filter_new_rows(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {"payments": batch_df.filter("_is_new").drop("_is_new")}

    return append_to_tables(
        distinct_payments,
        output,
        filter_new_rows,
        mode="update",
        state=LARGE_STATE_CONF,
        every=every,
    )


def stream_payment_ingest(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest the available payment lines and return each line's status and, if accepted, its parsed values."""
    output = output or new_scratch_path(spark, "payment-feed")
    load_lines(
        stream_table(spark, data_dir, "payment_lines"), output
    ).awaitTermination()
    accepted = read_appended(spark, output, "accepted")
    rejected = read_appended(spark, output, "quarantine").select(
        "line_id", F.col("reason").alias("status")
    )
    return rejected.unionByName(
        accepted.withColumn("status", F.lit(ACCEPTED)), allowMissingColumns=True
    )


def stream_payment_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    model: LinearModel | str = CURRENT_MODEL,
    output: str | None = None,
) -> DataFrame:
    """Score the available payments and return all alerts raised so far."""
    output = output or new_scratch_path(spark, "payment-alerts")
    payments = stream_table(spark, data_dir, "payments")
    raise_alerts(payments, LinearModel.resolve(spark, model), output).awaitTermination()
    return read_appended(spark, output, "alerts")


def stream_payment_class_balance(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update and return the hourly class counts, assigning late payments to their event-time hour."""
    output = output or new_scratch_path(spark, "payment-balance")
    count_classes_per_hour(
        stream_table(spark, data_dir, "payments"), output
    ).awaitTermination()
    return read_latest_snapshot(spark, output)


def stream_payment_distinct(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally deduplicate payments and return all distinct payments so far."""
    output = output or new_scratch_path(spark, "distinct-payments")
    deduplicate_payments(
        stream_table(spark, data_dir, "payments"), output
    ).awaitTermination()
    return read_appended(spark, output, "payments")
