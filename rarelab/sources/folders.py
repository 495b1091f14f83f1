"""Atomic writes to output directories, and scratch storage shared across the cluster.

Existing paths are never overwritten. Output is written to a hidden staging directory and renamed
on success, so an interrupted job can safely be rerun. This requires a file system with atomic
directory renames, such as HDFS or a POSIX mount.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from rarelab.functions.columns import quoted
from rarelab.runtime import run_in_parallel

# Directories created by ``materialize`` within the innermost ``freeing_intermediates`` block.
_created_paths: ContextVar[list[tuple[JavaObject, JavaObject]]] = ContextVar(
    "made_in_block"
)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and qualified ``Path`` for any URI that Spark can write to."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which resolves the same way on every node."""
    return _resolve(spark, path)[1].toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.createNewFile(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any of the paths already exists."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"{path} already exists")


@contextmanager
def publishing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds."""
    require_absent(spark, path)
    file_system, target_path = _resolve(spark, path)
    staging_path = f"{target_path.getParent().toString()}/_drafts/{uuid.uuid4().hex}"
    yield staging_path
    require_absent(spark, path)
    if not file_system.rename(_resolve(spark, staging_path)[1], target_path):
        raise OSError(f"could not publish {staging_path} as {path}")


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write ``rows`` as Parquet and return the saved table. Fail if ``path`` exists."""
    spark = rows.sparkSession
    with publishing(spark, path) as staging_path:
        rows.write.parquet(staging_path)
    return spark.read.schema(rows.schema).parquet(path)


def write_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str
) -> None:
    """Write several Parquet tables as subdirectories of ``path`` in one atomic commit."""
    with publishing(spark, path) as staging_path:
        run_in_parallel(
            spark,
            lambda name: tables[name].write.parquet(f"{staging_path}/{name}"),
            tables,
        )


def write_partitions(
    spark: SparkSession, partitions: Mapping[str, DataFrame], path: str, column: str
) -> DataFrame:
    """Write same-schema DataFrames to ``<path>/<column>=<value>`` and return the partitioned table.

    Unlike ``partitionBy``, this leaves a readable table even for an empty partition.
    """
    write_tables(
        spark, {f"{column}={value}": df for value, df in partitions.items()}, path
    )
    return spark.read.parquet(path)


def write_once(rows: DataFrame, path: str) -> bool:
    """Atomically write ``rows`` as Parquet unless ``path`` exists. Return whether a write occurred."""
    if exists(rows.sparkSession, path):
        return False
    with publishing(rows.sparkSession, path) as staging_path:
        rows.write.parquet(staging_path)
    return True


def list_partition_numbers(
    spark: SparkSession, table_dir: str, column: str
) -> list[int]:
    """Return the integer values of the ``<column>=<value>`` partitions in ascending order."""
    file_system, hadoop_path = _resolve(spark, table_dir)
    if not file_system.exists(hadoop_path):
        return []
    entries = (
        status.getPath().getName().partition("=")
        for status in file_system.listStatus(hadoop_path)
    )
    return sorted(int(value) for prefix, _, value in entries if prefix == column)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rarelab-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_get_checkpoint_dir(spark)}/rarelab/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output``, failing fast if it already exists, or a new scratch path if it is ``None``."""
    if output is None:
        return new_scratch_path(spark, prefix)
    require_absent(spark, output)
    return output


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to an intermediate table in shared scratch storage and read it back.

    Unlike a cache, the table survives executor loss, so later passes never recompute the upstream
    lineage and always see the same data. Its directory is deleted when the application exits,
    or earlier under :func:`freeing_intermediates`.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "intermediate")
    rows.write.partitionBy(*partition_by).parquet(path)
    file_system, hadoop_path = _resolve(spark, path)
    file_system.deleteOnExit(hadoop_path)
    _created_paths.get([]).append((file_system, hadoop_path))
    return (
        spark.read.schema(rows.schema).parquet(path).select(*map(quoted, rows.columns))
    )


@contextmanager
def freeing_intermediates() -> Iterator[None]:
    """On exit from a block or decorated job, delete the tables that :func:`materialize` created within it.

    This keeps intermediates from accumulating in a long session. The job's result must not depend on them.
    """
    token = _created_paths.set(intermediates := [])
    try:
        yield
    finally:
        _created_paths.reset(token)
        for file_system, hadoop_path in intermediates:
            file_system.delete(hadoop_path, True)
            file_system.cancelDeleteOnExit(hadoop_path)
