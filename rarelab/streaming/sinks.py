"""Exactly-once Parquet sinks for streaming queries.

The checkpoint is stored inside the output directory, so the two stay in sync. Each micro-batch
is published as a ``batch=<id>`` partition. Writes are idempotent: a batch replayed after a restart
skips partitions that already exist. If ``every`` sets a trigger interval, such as ``'1 minute'``,
the query runs until stopped; otherwise it processes all available data and terminates.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarelab.runtime import cached, session_settings
from rarelab.sources.folders import list_partition_numbers, write_once

# Keep unbounded state in RocksDB on executor disks, and checkpoint only each batch's changelog.
LARGE_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Every batch writes a state file per shuffle partition, so use few when state is one row per hour or month.
SMALL_STATE_CONF = {"spark.sql.shuffle.partitions": "8"}


def append_to_tables(
    stream_df: DataFrame,
    output: str,
    route_batch: Callable[[DataFrame], Mapping[str, DataFrame]],
    *,
    mode: str = "append",
    state: Mapping[str, str] | None = None,
    rereads: bool | Callable[[DataFrame], bool] = False,
    every: str | None = None,
) -> StreamingQuery:
    """Split each micro-batch into named DataFrames with ``route_batch`` and append them to ``<output>/<name>``.

    Set ``rereads`` to cache the batch when it is scanned more than once. Pass a predicate
    to decide per batch.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        should_cache = rereads(batch_df) if callable(rereads) else rereads
        with cached(batch_df) if should_cache else nullcontext():
            written = [
                write_once(df, f"{output}/{name}/batch={batch_id}")
                for name, df in route_batch(batch_df).items()
            ]
            if not any(written):
                # Force evaluation: a stateful query commits its state only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{output}/progress"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with session_settings(stream_df.sparkSession, state or {}):
        return writer.foreachBatch(write_batch).trigger(**trigger).start()


def publish_snapshots(
    aggregate_df: DataFrame, output: str, *, every: str | None = None
) -> StreamingQuery:
    """Publish a full snapshot of a small aggregate after each batch, for :func:`read_latest_snapshot` to read."""
    return append_to_tables(
        aggregate_df,
        output,
        lambda df: {"versions": df},
        mode="complete",
        state=SMALL_STATE_CONF,
        every=every,
    )


def read_appended(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read all rows that :func:`append_to_tables` has appended to the named table."""
    return spark.read.parquet(f"{output}/{name}").drop("batch")


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest snapshot written by :func:`publish_snapshots`."""
    batch_ids = list_partition_numbers(spark, f"{output}/versions", "batch")
    if not batch_ids:
        raise FileNotFoundError(f"no batch has been stored in {output}")
    return spark.read.parquet(f"{output}/versions/batch={batch_ids[-1]}")
