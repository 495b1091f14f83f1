"""Shard files written directly by Spark tasks and committed with temporary names and a manifest.

A task writes each file under a unique temporary name and renames it on completion. Spark saves the output
of one successful attempt per task as the manifest, and the folder is then published with a single rename.
Readers rely only on the manifest, so orphan files from failed or duplicate attempts are never read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from rarelab.llm.batches import arrow_schema
from rarelab.runtime import shuffle_partitions
from rarelab.sources.folders import absolute_uri, publishing

MANIFEST = "manifest"


class ShardFolder:
    """Task-side handle to a shard folder. PyArrow must be able to access its filesystem from every executor."""

    def __init__(self, uri: str) -> None:
        self.files, self.path = FileSystem.from_uri(
            quote(uri.replace("s3a://", "s3://", 1), safe="/:@")
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a committed file for binary reading."""
        return self.files.open_input_stream(
            f"{self.path}/{name}", compression=None, buffer_size=1 << 20
        )


class PendingFile:
    """An output file that has a temporary name until committed. Tracks its size and checksum as it is written."""

    def __init__(self, folder: ShardFolder) -> None:
        folder.files.create_dir(folder.path)
        self._folder = folder
        self._path = f"{folder.path}/_{uuid.uuid4().hex}.open"
        self._stream = folder.files.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )
        self.n_bytes, self.sha256 = 0, hashlib.sha256()

    def write(self, data: bytes) -> None:
        """Append to the file."""
        self.n_bytes += self._stream.write(data)
        self.sha256.update(data)

    def commit(self, name: str) -> dict:
        """Close and rename the file, and return its manifest entry. ``name`` must be unique to this content."""
        self._stream.close()
        self._folder.files.move(self._path, f"{self._folder.path}/{name}")
        return {
            "file": name,
            "n_bytes": self.n_bytes,
            "sha256": self.sha256.hexdigest(),
        }


def write_shards(
    df: DataFrame,
    path: str,
    writer: Callable[[ShardFolder, Iterator[pa.RecordBatch]], Iterable[dict]],
    ddl: str,
) -> DataFrame:
    """Write each partition to files with ``writer``, publish them at ``path``, and return the manifest.

    The manifest has ``file``, ``n_bytes``, ``sha256`` and the columns of ``ddl``. Fails if ``path`` exists.
    """
    spark = df.sparkSession
    ddl = f"file string, n_bytes bigint, sha256 string, {ddl}"
    schema = arrow_schema(ddl)
    with publishing(spark, path) as staging_path:

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.RecordBatch.from_pylist(
                list(writer(ShardFolder(staging_path), batches)), schema
            )

        df.mapInArrow(write_partition, ddl).write.parquet(f"{staging_path}/{MANIFEST}")
    return spark.read.parquet(f"{path}/{MANIFEST}")


def read_shards(
    spark: SparkSession,
    path: str,
    reader: Callable[[ShardFolder, dict], Iterable[pa.RecordBatch]],
    ddl: str,
) -> DataFrame:
    """Distribute the manifest entries across the cluster and read each shard with ``reader``."""
    uri = absolute_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = ShardFolder(uri)
        for batch in batches:
            for entry in batch.to_pylist():
                yield from reader(folder, entry)

    manifest_df = spark.read.parquet(f"{path}/{MANIFEST}")
    return manifest_df.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, ddl
    )
