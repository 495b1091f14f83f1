"""Read and write WARC archives. Output is byte-identical regardless of input order or partitioning."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.llm.batches import SLICE_BYTES, arrow_schema, text_slices
from rarelab.llm.ranges import range_bounds, range_partition_id
from rarelab.llm.shard_files import PendingFile, ShardFolder, read_shards, write_shards
from rarelab.llm.warc_records import Capture, format_record, parse_records
from rarelab.runtime import shuffle_partitions
from rarelab.sources.folders import materialize

HEADER_BYTES = 500
GZIP_LEVEL = 6

_RANGE_KEY = ("url", "id_order")
_RECORD_KEY = (*_RANGE_KEY, "page_id", "content")
_FILES_SCHEMA = "shard int, n_records bigint, first_url string, last_url string"
_RECORDS_SCHEMA = (
    "page_id bigint, url string, record_id string, record_type string, refers_to bigint, refers_to_record string, "
    "payload_bytes bigint, payload_digest string, payload binary, file string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    *,
    shards: int | None = None,
    max_file_bytes: int = 10**9,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1, tzinfo=UTC),
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one gzipped WARC record per page to the directory ``path`` and return the manifest.

    Records are sorted by URL and key, and range-partitioned into ``shards`` shards of similar size (by
    default one per shuffle partition), so a hot URL can span shards. Each shard rolls over to a new file
    before exceeding ``max_file_bytes``; an oversized record gets its own file. Identical payloads of at
    least ``min_revisit_bytes`` are deduplicated: the page with the largest key becomes the response
    record and the others become revisit records that refer to it. Payloads are shuffled only once.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``about:blank``. A null key is
    omitted from its record and treated as the smallest key. Rows with the same key, URL and HTML produce
    a single record. Empty input produces an empty manifest. Other columns are ignored.
    """
    page_id = column(key).cast("bigint")
    payload = F.coalesce(column(html).cast("binary"), F.lit(b""))
    records = pages.select(
        F.coalesce(F.make_valid_utf8(column(url).cast("string")), F.lit("")).alias(
            "url"
        ),
        F.coalesce(page_id, F.xxhash64(payload)).alias("id_order"),
        page_id.alias("page_id"),
        # SHA-256 has no known collisions, unlike the SHA-1 used for WARC digests.
        F.unhex(F.sha2(payload, 256)).alias("content"),
        payload.alias("payload"),
    )
    index = materialize(
        records.select(
            *_RECORD_KEY, F.octet_length("payload").cast("bigint").alias("size")
        )
    )
    n_shards = shards or shuffle_partitions(pages.sparkSession)
    bounds = range_bounds(index, _RANGE_KEY, n_shards, F.col("size") + HEADER_BYTES)
    # Sort each revisit marker directly before its page to join them without shuffling payloads again.
    sorted_df = (
        records.unionByName(
            _find_revisits(index.filter(F.col("size") >= min_revisit_bytes)),
            allowMissingColumns=True,
        )
        .withColumn("shard", range_partition_id(_RANGE_KEY, bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions(*_RECORD_KEY, F.col("original").isNull())
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return write_shards(
        sorted_df, path, partial(_write_shard, date, max_file_bytes), _FILES_SCHEMA
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Stream each archive in the manifest and return one row per record. Fails on a corrupt record.

    For revisits, ``payload`` is null, but ``payload_bytes`` and ``payload_digest`` still describe the page.
    """
    return read_shards(
        spark, path, partial(_read_file, arrow_schema(_RECORDS_SCHEMA)), _RECORDS_SCHEMA
    )


def _find_revisits(index: DataFrame) -> DataFrame:
    """Return the record key of each page with a duplicate payload, and the ``original`` it refers to."""
    page = F.struct("page_id", "url")
    per_payload = index.groupBy("content").agg(
        F.max(page).alias("original"), F.min(page).alias("lowest")
    )
    # Materialize so Spark can split skewed join partitions, or broadcast this table if it is small.
    originals = materialize(
        per_payload.filter(F.col("original") != F.col("lowest")).drop("lowest")
    )
    return (
        index.join(originals, "content")
        .filter(page != F.col("original"))
        .select(*_RECORD_KEY, "original")
    )


def _iter_gzip_members(
    date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each page with its record as a separate gzip member, so readers can seek to any record."""
    rows = (
        row
        for batch in batches
        for chunk in text_slices(batch["payload"])
        for row in batch[chunk].to_pylist()
    )
    for _, group in groupby(rows, itemgetter(*_RECORD_KEY)):
        original = None
        for row in group:
            original = original or row["original"]
        page = Capture(row["url"], row["page_id"])
        record = format_record(
            page, row["payload"], date, original and Capture(**original)
        )
        yield row, gzip.compress(record, GZIP_LEVEL, mtime=0)


def _write_shard(
    date: str, max_bytes: int, folder: ShardFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    members = _iter_gzip_members(date, batches)
    row, member = next(members, (None, b""))
    for file_index in count():
        if row is None:
            return
        file = PendingFile(folder)
        entry = {"shard": row["shard"], "n_records": 0, "first_url": row["url"]}
        while row and (not file.n_bytes or file.n_bytes + len(member) <= max_bytes):
            file.write(member)
            entry |= {"n_records": entry["n_records"] + 1, "last_url": row["url"]}
            row, member = next(members, (None, b""))
        yield entry | file.commit(f"part-{entry['shard']:06d}-{file_index:05d}.warc.gz")


def _read_file(
    schema: pa.Schema, folder: ShardFolder, entry: dict
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes, n_records = [], 0, 0
    with folder.open(entry["file"]) as compressed, gzip.open(compressed) as stream:
        for n_records, record in enumerate(parse_records(stream), 1):
            buffer.append(record | {"file": entry["file"]})
            buffered_bytes += record["payload_bytes"] + HEADER_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, schema)
                buffer, buffered_bytes = [], 0
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {n_records} records, but the manifest lists {entry['n_records']}"
        )
    yield pa.RecordBatch.from_pylist(buffer, schema)
