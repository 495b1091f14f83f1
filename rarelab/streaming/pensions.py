"""Streaming labelling, profiling and sampling of the pension payroll."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rarelab.functions.columns import month_start
from rarelab.operators.joins import hot_keys, bloom_filter_by_key
from rarelab.operators.profiling import completeness, presence
from rarelab.operators.sampling import stratified_sample
from rarelab.plans.pensions.portfolio import Portfolio, label_deaths
from rarelab.plans.pensions.schema import (
    CLIENT_KEY,
    HOLDER,
    INSURED,
    LABEL,
    NAME_FLAG,
    PAYROLL_ID,
    PII_COLUMNS,
    ROW_IDS,
)
from rarelab.runtime import fits_broadcast, is_much_larger
from rarelab.sources.folders import new_scratch_path
from rarelab.sources.tables import read_table, stream_table
from rarelab.streaming.sinks import (
    append_to_tables,
    publish_snapshots,
    read_appended,
    read_latest_snapshot,
)


def append_to_cohort(
    payroll: DataFrame, clients: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Join each payroll batch to the client table, label it, and append it to ``cohort``.

    Hot keys are detected once for the clients and per batch for the payroll, so skew is handled in the batch
    where it occurs. Clients are Bloom-filtered by the batch's join keys before the shuffle, unless the
    batch is much larger than the whole client table. Such a batch is scanned only twice, for its keys and for
    the join, which is cheaper than caching all its columns.
    """
    clients = clients.drop(*PII_COLUMNS)
    hot_client_keys = (
        None if fits_broadcast(clients) else hot_keys(clients, [CLIENT_KEY])
    )

    def join_and_label(batch_df: DataFrame) -> dict[str, DataFrame]:
        candidate_clients = (
            clients
            if hot_client_keys is None
            else bloom_filter_by_key(clients, CLIENT_KEY, batch_df)
        )
        return {
            "cohort": Portfolio(candidate_clients, batch_df).cohort(
                hot_clients=hot_client_keys
            )
        }

    def should_cache(batch_df: DataFrame) -> bool:
        return hot_client_keys is not None and not is_much_larger(batch_df, clients)

    return append_to_tables(
        payroll.drop(*PII_COLUMNS),
        output,
        join_and_label,
        rereads=should_cache,
        every=every,
    )


def profile_by_month(
    payroll: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish snapshots of each column's completeness per payroll month. The state holds one row per month."""
    counts = presence(
        payroll, by=[month_start(F.col("processed_at")).alias("month_start")]
    )
    return publish_snapshots(
        completeness(counts).drop("n_present", "position"), output, every=every
    )


def sample_payroll(
    payroll: DataFrame,
    rates: Mapping[int, float],
    seed: int,
    output: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append a class-stratified payroll sample to ``sample``. Selection is deterministic by row id and seed."""
    sampled = stratified_sample(
        label_deaths(payroll).drop(*PII_COLUMNS), LABEL, rates, seed, [PAYROLL_ID]
    )
    return append_to_tables(
        sampled, output, lambda batch_df: {"sample": batch_df}, every=every
    )


def stream_cohort_labelling(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append payroll rows loaded since the last run to the cohort, and return its ids, names and flags."""
    output = output or new_scratch_path(spark, "growing-cohort")
    clients = read_table(spark, data_dir, "pension_clients")
    append_to_cohort(
        stream_table(spark, data_dir, "pension_payroll"), clients, output
    ).awaitTermination()
    cohort = read_appended(spark, output, "cohort")
    return cohort.select(
        *ROW_IDS,
        CLIENT_KEY,
        INSURED,
        "processed_at",
        HOLDER,
        "branch",
        NAME_FLAG,
        LABEL,
    )


def stream_payroll_completeness(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Update and return monthly payroll completeness, to detect columns that are no longer populated."""
    output = output or new_scratch_path(spark, "payroll-completeness")
    profile_by_month(
        stream_table(spark, data_dir, "pension_payroll"), output
    ).awaitTermination()
    return read_latest_snapshot(spark, output)


def stream_payroll_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    death_rate: float = 0.97,
    other_rate: float = 0.03,
    seed: int = 0,
    output: str | None = None,
) -> DataFrame:
    """Build a training sample from the payroll stream, keeping nearly all deaths and downsampling other rows."""
    output = output or new_scratch_path(spark, "payroll-sample")
    payroll = stream_table(spark, data_dir, "pension_payroll")
    sample_payroll(
        payroll, {0: other_rate, 1: death_rate}, seed, output
    ).awaitTermination()
    return read_appended(spark, output, "sample").select(
        PAYROLL_ID, CLIENT_KEY, "processed_at", LABEL
    )
