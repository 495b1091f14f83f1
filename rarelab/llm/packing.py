"""Sequence packing using first-fit decreasing within random groups of documents.

Groups are packed independently, so the work scales to any number of tasks. Each sequence contains a
random sample of the whole corpus rather than consecutive documents from a single source.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelab.llm.batches import arrow_schema, to_binary_array, record_batch, text_slices
from rarelab.llm.bin_packing import first_fit_decreasing
from rarelab.llm.tokens import ENCODE_SLICE_BYTES, TextEncoder, select_sanitized_texts
from rarelab.operators.rows import with_duplicate_index

SEQUENCE_TOKENS = 2048
DOCUMENTS_PER_GROUP = 4096
# sequence_id = group index * SEQUENCES_PER_GROUP + sequence index within the group.
SEQUENCES_PER_GROUP = 1 << 32

_CHUNKS_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_into_chunks(
    docs: DataFrame,
    encoder: TextEncoder,
    capacity: int = SEQUENCE_TOKENS,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each document into chunks of at most ``capacity`` tokens. Documents that fit are not split.

    The output columns are ``doc_id``, ``start`` (the chunk's token offset in the document), ``length``,
    ``doc_tokens`` and ``ids`` (little-endian uint32). Null or empty text produces only the end token.
    """
    schema = arrow_schema(_CHUNKS_SCHEMA)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], ENCODE_SLICE_BYTES):
                chunks = encoder.pieces(batch["text"][row_slice], capacity)
                columns = {
                    "doc_id": batch["doc_id"][row_slice].take(chunks.owners),
                    "start": chunks.starts,
                    "length": np.diff(chunks.offsets),
                    "doc_tokens": chunks.doc_tokens,
                    "ids": to_binary_array(chunks.ids.astype("<u4"), chunks.offsets),
                }
                yield record_batch(columns, schema)

    return select_sanitized_texts(docs, key, text).mapInArrow(
        tokenize_batches, _CHUNKS_SCHEMA
    )


def group_count(docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP) -> int:
    """Return the number of groups needed for about ``documents_per_group`` each. Larger groups need less padding."""
    return max(1, -(-docs.count() // documents_per_group))


def pack_chunks(
    chunks: DataFrame, n_groups: int, capacity: int = SEQUENCE_TOKENS, seed: int = 0
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and ``offset``. Sequences are filled contiguously from offset 0.

    Requires ``doc_id``, ``start`` and ``length``. Other columns are passed through, so drop ``ids`` first
    to avoid shuffling token data. Duplicate rows are all packed: each gets a ``copy`` index and is assigned
    to a group independently. The result is deterministic for a given seed, regardless of row order or
    partitioning. Empty input returns no rows, and existing columns with the same names are overwritten.
    """
    indexed = with_duplicate_index(
        chunks.drop("copy", "sequence_id", "offset", "_draw", "_group"), "copy"
    )
    hashed = indexed.withColumn(
        "_draw", F.xxhash64(F.lit("packing"), F.lit(seed), "doc_id", "copy")
    )
    output_schema = StructType(
        [*indexed.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )
    groups = hashed.withColumn("_group", F.pmod("_draw", F.lit(n_groups))).groupBy(
        "_group"
    )
    return groups.applyInArrow(
        lambda group: _pack_group(group, capacity), output_schema
    )


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, padded ``ids``, and its chunks' ``doc_ids`` and ``lengths``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.rpad(
                concatenated_ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    tiebreak_cols = [
        field.name for field in group.schema if not pa.types.is_nested(field.type)
    ]
    group = group.sort_by([(name, "ascending") for name in ["_draw", *tiebreak_cols]])
    bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
    sequence_ids = group["_group"][0].as_py() * SEQUENCES_PER_GROUP + bins
    chunks = group.drop_columns(["_draw", "_group"])
    return chunks.append_column("sequence_id", pa.array(sequence_ids)).append_column(
        "offset", pa.array(offsets)
    )
