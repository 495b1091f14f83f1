"""Training shards: token ids packed by best-fit decreasing and written as NumPy arrays.

A shard file contains four concatenated ``.npy`` arrays, read by successive ``numpy.load`` calls:

``ids``
    One padded sequence per row. Stored first so that it can be memory-mapped.
``cu_seqlens``
    Cumulative segment lengths over the flattened matrix, from 0 to its size, as expected by
    variable-length attention kernels. A row's trailing padding is a separate segment.
``position_resets``
    One bit per token, packed along the rows, set where the position id resets to 0.
``segments``
    Each segment's source document and its ``start`` offset in that document; -1 for padding.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from rarelab.llm.batches import (
    arrow_schema,
    to_binary_array,
    lengths_to_offsets,
    record_batch,
    text_slices,
)
from rarelab.llm.bin_packing import best_fit_decreasing
from rarelab.llm.shard_files import PendingFile, ShardFolder, read_shards, write_shards
from rarelab.llm.tokens import ENCODE_SLICE_BYTES, TextEncoder, select_sanitized_texts

SEGMENTS_PER_BATCH = 1024

_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_doc_id", "?"), ("start", "<i8"), ("doc_tokens", "<i8")]
)
_TOTALS_SCHEMA = "n_sequences bigint, n_segments bigint, n_tokens bigint"
_SEGMENTS_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, file string, row bigint, offset bigint, ids binary"


class TokenShard(NamedTuple):
    """The arrays stored in one shard file."""

    ids: np.ndarray
    cu_seqlens: np.ndarray
    position_resets: np.ndarray
    segments: np.ndarray


def write_token_shards(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    *,
    capacity: int = 2048,
    shard_tokens: int = 1 << 23,
    pad_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and pack all documents, publish the shards at ``path``, and return the manifest.

    Only documents longer than ``capacity`` are split, and no tokens are dropped. A task flushes a shard once
    it has buffered ``shard_tokens`` tokens, so there is no shuffle or key skew. As a result, adjacent
    documents share a shard; repartition the input first to avoid this.

    A null or empty text is encoded as just the end token. Null keys and duplicate rows are preserved.
    Empty input produces an empty manifest. Other columns are ignored.
    """

    def write_partition(
        folder: ShardFolder, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        for index, (ids, lengths, metadata) in enumerate(
            _iter_shard_inputs(batches, encoder, capacity, shard_tokens)
        ):
            shard = _pack_shard(ids, lengths, metadata, capacity, pad_id)
            file = PendingFile(folder)
            for array in shard:
                np.save(file, array)
            # Include a content hash in the name, since a retried task may receive its rows in a different order.
            name = f"part-{TaskContext.get().partitionId():06d}-{index:04d}-{file.sha256.hexdigest()[:16]}.npy"
            yield file.commit(name) | {
                "n_sequences": len(shard.ids),
                "n_segments": len(lengths),
                "n_tokens": len(ids),
            }

    return write_shards(
        select_sanitized_texts(docs, key, text), path, write_partition, _TOTALS_SCHEMA
    )


def read_token_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read all non-padding segments, with ``ids`` as little-endian uint32 bytes. Fails on a corrupt file."""
    return read_shards(
        spark,
        path,
        partial(_read_segments, arrow_schema(_SEGMENTS_SCHEMA)),
        _SEGMENTS_SCHEMA,
    )


def load_shard(file: BinaryIO) -> TokenShard:
    """Read an open shard file, as a training loop would."""
    return TokenShard(*(np.load(file) for _ in TokenShard._fields))


def position_ids(shard: TokenShard, rows: slice = slice(None)) -> np.ndarray:
    """Return each token's position within its segment for the given rows."""
    positions = np.arange(shard.ids.shape[1], dtype=np.int32)
    resets = np.unpackbits(shard.position_resets[rows], axis=1, count=len(positions))
    return positions - np.maximum.accumulate(resets * positions, axis=1)


def _iter_shard_inputs(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    capacity: int,
    shard_tokens: int,
) -> Iterator[list[np.ndarray]]:
    """Yield the token ids, chunk lengths and chunk metadata for each shard."""
    buffer = []
    for batch in batches:
        for row_slice in text_slices(
            batch["text"], min(ENCODE_SLICE_BYTES, 2 * shard_tokens)
        ):
            chunks = encoder.pieces(batch["text"][row_slice], capacity)
            doc_ids = batch["doc_id"][row_slice].take(chunks.owners)
            fields = [
                doc_ids.fill_null(0),
                doc_ids.is_valid(),
                chunks.starts,
                chunks.doc_tokens,
            ]
            buffer.append(
                (
                    chunks.ids,
                    np.diff(chunks.offsets),
                    np.rec.fromarrays(fields, _SEGMENT_DTYPE),
                )
            )
            if sum(len(ids) for ids, _, _ in buffer) >= shard_tokens:
                shard_inputs, buffer = list(map(np.concatenate, zip(*buffer))), []
                yield shard_inputs
    if buffer:
        yield list(map(np.concatenate, zip(*buffer)))


def _pack_shard(
    ids: np.ndarray,
    lengths: np.ndarray,
    metadata: np.ndarray,
    capacity: int,
    pad_id: int,
) -> TokenShard:
    rows, offsets = best_fit_decreasing(lengths, capacity)
    row_lengths = np.bincount(rows, lengths).astype(np.int64)
    packed = np.full(len(row_lengths) * capacity, pad_id, ids.dtype)
    targets = rows * capacity + offsets
    for source, target, length in zip(
        lengths_to_offsets(lengths).tolist(), targets.tolist(), lengths.tolist()
    ):
        packed[target : target + length] = ids[source : source + length]

    padded_rows = np.flatnonzero(row_lengths < capacity)
    starts = np.concatenate(
        [targets, padded_rows * capacity + row_lengths[padded_rows]]
    )
    segments = np.concatenate(
        [metadata, np.array([(-1, False, -1, 0)] * len(padded_rows), _SEGMENT_DTYPE)]
    )
    resets = np.zeros((len(row_lengths), capacity), bool)
    resets.flat[starts] = True
    order = np.argsort(starts)
    return TokenShard(
        packed.reshape(-1, capacity),
        np.append(starts[order], len(packed)),
        np.packbits(resets, 1),
        segments[order],
    )


def _read_segments(
    schema: pa.Schema, folder: ShardFolder, entry: dict
) -> Iterator[pa.RecordBatch]:
    shard = _load_verified_shard(folder, entry)
    for batch_start in range(0, len(shard.segments), SEGMENTS_PER_BATCH):
        segments = shard.segments[batch_start : batch_start + SEGMENTS_PER_BATCH]
        bounds = shard.cu_seqlens[batch_start : batch_start + SEGMENTS_PER_BATCH + 1]
        rows, offsets = np.divmod(bounds[:-1], shard.ids.shape[1])
        columns = {
            "doc_id": pa.array(segments["doc_id"].copy(), mask=~segments["has_doc_id"]),
            "start": segments["start"].copy(),
            "length": np.diff(bounds),
            "doc_tokens": segments["doc_tokens"].copy(),
            "file": [entry["file"]] * len(segments),
            "row": rows,
            "offset": offsets,
            "ids": to_binary_array(
                shard.ids.ravel()[bounds[0] : bounds[-1]].astype("<u4"),
                bounds - bounds[0],
            ),
        }
        yield record_batch(columns, schema).filter(segments["start"] >= 0)


def _load_verified_shard(folder: ShardFolder, entry: dict) -> TokenShard:
    with folder.open(entry["file"]) as stream:
        content = stream.read(entry["n_bytes"])
    if hashlib.sha256(content).hexdigest() != entry["sha256"]:
        raise ValueError(f"{entry['file']} does not match the manifest")
    return load_shard(io.BytesIO(content))
