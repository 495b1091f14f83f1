"""DataFrame utilities for validating and adding columns, sampling, unions and counting duplicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from rarelab.functions.columns import quoted

OPAQUE_COLUMNS_PER_STEP = 6
COPIES_PER_CHUNK = 10_000


def require_columns(df: DataFrame, names: Iterable[str], role: str) -> None:
    """Raise ``ValueError`` listing any required columns that are missing."""
    existing_cols = set(df.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise ValueError(f"missing {role} column: {', '.join(missing_cols)}")


def require_known_columns(drop_cols: Iterable[str], *dfs: DataFrame) -> None:
    """Raise ``ValueError`` listing any columns to drop that no DataFrame has, as a typo would silently keep one."""
    existing_cols = {name for df in dfs for name in df.columns}
    if unknown_cols := [name for name in drop_cols if name not in existing_cols]:
        raise ValueError(f"unknown column to drop: {', '.join(unknown_cols)}")


def with_opaque_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add or replace columns through a single-row generator, which acts as an optimizer barrier.

    Use this for expressions that are expensive or reference many columns. Catalyst would inline a regular
    column's expression into every downstream filter and infer a constraint for each combination of its
    inputs' aliases, which hangs on wide tables. Adding columns in small batches also keeps each generated
    method small enough for the JVM to compile. No expression may reference a column that another replaces.
    """
    output_cols = {name: quoted(name) for name in df.columns}
    nested_cols = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, StructType | ArrayType)
    ]
    for batch in batched(enumerate(exprs), OPAQUE_COLUMNS_PER_STEP):
        if nested_cols:
            # Move nested columns last: Spark loses track of a generator's inputs if it prunes one that precedes them.
            df = df.select(*map(quoted, df.drop(*nested_cols).columns + nested_cols))
        df = df.select(
            "*",
            F.inline(
                F.array(F.struct(*(exprs[name].alias(f"_new{i}") for i, name in batch)))
            ),
        )
        output_cols |= {name: F.col(f"_new{i}").alias(name) for i, name in batch}
    return df.select(*output_cols.values())


def sample_rows(df: DataFrame, size: int) -> DataFrame:
    """Sample about ``size`` rows, or all if there are fewer. Use only to plan partitioning, never for results."""
    return df.sample(fraction=size / max(df.count(), size), seed=0)


def tagged_union(dfs: Sequence[DataFrame], tag: str = "g_id") -> DataFrame:
    """Union the DataFrames, keeping duplicates, and append each one's list index as the ``tag`` column.

    Column names and types must match: a plain union would silently widen types or misalign columns.
    """
    if not dfs:
        raise ValueError("there are no tables to stack")
    expected_dtypes = dfs[0].dtypes
    for index, df in enumerate(dfs):
        if df.dtypes != expected_dtypes:
            raise ValueError(
                f"table {index} has the columns {df.dtypes}, but table 0 has {expected_dtypes}"
            )
    if tag in dfs[0].columns:
        raise ValueError(f"the tables already have a column {tag!r}")
    return reduce(
        DataFrame.union,
        (df.withColumn(tag, F.lit(index)) for index, df in enumerate(dfs)),
    )


def distinct_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows and count occurrences in ``n_copies``. Null equals null, NaN equals NaN and 0.0 equals -0.0."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("n_copies"))


def with_duplicate_index(df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based index within each group of identical rows, independent of input order.

    Duplicates are counted before the shuffle and regenerated after it. To avoid skew, very frequent rows
    are regenerated in chunks distributed across the cluster, so no task has to hold or write every copy.
    """
    columns = list(map(quoted, df.columns))
    counts_df = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    last_index = F.col("_copies") - 1
    chunk_start = F.col("_first_copy")
    extra_chunk_starts = F.explode(
        F.sequence(F.lit(COPIES_PER_CHUNK), last_index, F.lit(COPIES_PER_CHUNK))
    ).alias("_first_copy")
    extra_chunks_df = (
        counts_df.filter(last_index >= COPIES_PER_CHUNK)
        .select("*", extra_chunk_starts)
        .repartition("_first_copy", *columns)
    )
    indices = F.sequence(
        chunk_start, F.least(chunk_start + COPIES_PER_CHUNK - 1, last_index)
    )
    return extra_chunks_df.union(counts_df.select("*", F.lit(0))).select(
        *columns, F.explode(indices).alias(name)
    )


def with_content_id(df: DataFrame, name: str) -> DataFrame:
    """Add a key for deterministic sampling, if absent: a 64-bit hash of each row and its duplicate index."""
    if name in df.columns:
        return df
    return with_duplicate_index(df, name).withColumn(
        name, F.xxhash64(*map(quoted, df.columns), name)
    )
