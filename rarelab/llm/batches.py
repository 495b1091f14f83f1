"""Helpers for applying vectorized functions to a text column in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarelab.functions.columns import column, quoted

SLICE_BYTES = 1 << 20

Columns = Mapping[str, np.ndarray | pa.Array | list]
MetricsFn = Callable[[pa.Array], Columns]


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns, using the schema's field order and types."""
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between each pair of consecutive offsets. Empty segments sum to 0."""
    dtype = np.float64 if values.dtype.kind == "f" else np.int64
    non_empty = offsets[:-1] < offsets[1:]
    sums = np.zeros(len(non_empty), dtype)
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return sums


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one element per segment, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array | pa.ChunkedArray, dtype: np.dtype | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array without nulls. Inverse of :func:`to_binary_array`."""
    array = array.cast(pa.large_binary())
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``max_bytes`` excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = np.flatnonzero(np.diff(starts // max_bytes)) + 1
    yield from (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )
    # Python workers are reused across tasks and would otherwise retain their peak memory while idle.
    pa.default_memory_pool().release_unused()


def compute_text_metrics(
    text: Column, metrics_fn: MetricsFn, ddl: str, slice_bytes: int = SLICE_BYTES
) -> Column:
    """Apply ``metrics_fn`` as a vectorized Arrow UDF and return a struct of metrics for each text."""
    schema = arrow_schema(ddl)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        batches = (
            record_batch(metrics_fn(texts[row_slice]), schema)
            for row_slice in text_slices(texts, slice_bytes)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return F.arrow_udf(compute_metrics, StructType.fromDDL(ddl))(text.cast("string"))


def with_text_metrics(
    docs: DataFrame,
    text: str,
    metrics_fn: MetricsFn,
    ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the fields of :func:`compute_text_metrics` as columns, replacing existing columns with the same names."""
    other_cols = docs.drop(*StructType.fromDDL(ddl).names).columns
    # Wrapping the UDF in a generator stops filter pushdown on these columns from evaluating it twice per row.
    return docs.select(
        *map(quoted, other_cols),
        F.inline(
            F.array(compute_text_metrics(column(text), metrics_fn, ddl, slice_bytes))
        ),
    )
