"""Readers for Parquet tables in a data directory, and helpers for small driver-side DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 64 << 30
) -> DataFrame:
    """Read a Parquet table as a file stream, with about ``batch_bytes`` per micro-batch."""
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The file stream source rejects a path to a single file, but accepts a glob that matches one.
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
        f"{escaped_dir}/{{{name}.parquet}}"
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, such as one row per feature or class.

    Converting through Arrow passes the data directly to the JVM, so Spark knows its size and needs no
    Python worker to read it.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def materialize_report(report: DataFrame) -> DataFrame:
    """Collect a small report into a local DataFrame so that it can be reused without recomputation."""
    return report.sparkSession.createDataFrame(report.toArrow(), report.schema)
