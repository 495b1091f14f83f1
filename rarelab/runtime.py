"""Spark session setup and helpers for configuration, plan inspection, caching and concurrency."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile methods above this size, so have Spark generate several smaller ones instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoids a sort when writing a table partitioned by split or by sample.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # No job adds JARs to its session, so a per-session class loader would only slow down compiling generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of each expression makes planning over wide tables slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_JOBS = 8
# The size ratio at which Spark's join planner considers one side much larger than the other.
SIZE_RATIO_THRESHOLD = 3
# Spark's estimate for a source of unknown size, such as a database or a message queue, far exceeds this value.
UNKNOWN_BYTES = 1 << 50

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Master, memory and partition counts are left to the deployment."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=options).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame, based on its files, without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= threshold


def is_much_larger(rows: DataFrame, other: DataFrame) -> bool:
    """Return whether ``rows`` has a known size of more than ``SIZE_RATIO_THRESHOLD`` times that of ``other``."""
    return (
        SIZE_RATIO_THRESHOLD * estimated_bytes(other)
        < estimated_bytes(rows)
        < UNKNOWN_BYTES
    )


def is_parquet_scan(rows: DataFrame) -> bool:
    """Return whether the plan is a Parquet scan with only projections and filters, and so is cheap to recompute."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    return (
        plan.nodeName() == "LogicalRelation" and plan.relation().toString() == "parquet"
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` and unpersist it on exit. An already cached DataFrame is left unchanged."""
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to make use of idle executors."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Wrapping per item gives each thread its own copy of the caller's job group, tags and context.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
