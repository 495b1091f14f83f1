"""Joins between fact and dimension tables that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import all_present, column, quoted
from rarelab.runtime import (
    cached,
    estimated_bytes,
    fits_broadcast,
    is_much_larger,
    is_parquet_scan,
    shuffle_partitions,
)
from rarelab.sources.tables import materialize_report

# The target row count per salt is the average row count per task divided by this value.
SALTS_PER_TASK = 4
MIN_ROWS_PER_SALT = 100
# Hot key detection uses hash buckets, sized so that this many average buckets hold one salt's rows.
BUCKETS_PER_SALT = 4
BLOOM_FILTER_WORDS = 1 << 22


class JoinKeyPair(NamedTuple):
    """A dimension column and the fact column it must equal in a join."""

    dimension: str
    fact: str


def shared_keys(key_pairs: Sequence[JoinKeyPair]) -> list[str]:
    """Return the join keys that have the same name on both sides and so appear once in the result."""
    return [pair.fact for pair in key_pairs if pair.fact == pair.dimension]


def joined_columns(
    fact_df: DataFrame, dim_df: DataFrame, key_pairs: Sequence[JoinKeyPair]
) -> tuple[list[str], list[str]]:
    """Return the fact columns and the dimension columns in the output of :func:`left_join`."""
    dim_cols = [name for name in dim_df.columns if name not in shared_keys(key_pairs)]
    return [name for name in fact_df.columns if name not in dim_cols], dim_cols


def left_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key_pairs: Sequence[JoinKeyPair],
    *,
    fact_id: str | None = None,
    dimension_id: str | None = None,
    unique: bool = False,
    hot_in_facts: DataFrame | None = None,
    hot_in_dimension: DataFrame | None = None,
) -> DataFrame:
    """Left join the fact table to the dimension table on all key pairs.

    Null keys never match. A join key with the same name on both sides keeps the fact value; for any
    other name collision the dimension column is kept.

    If the dimension is too large to broadcast, hot keys on either side and null keys are salted across
    tasks, using that side's ID column if given and the input partition otherwise. ``unique`` declares
    that the dimension has one row per key, which skips its hot key detection. Passing a side's
    precomputed :func:`hot_keys` also skips detection, which helps when a table is joined repeatedly.
    """
    if not key_pairs:
        raise ValueError("a join needs at least one key pair")
    keys = [f"_key{index}" for index in range(len(key_pairs))]
    fact_cols, dim_cols = joined_columns(fact_df, dim_df, key_pairs)
    fact_df = fact_df.withColumns(
        {key: column(pair.fact) for key, pair in zip(keys, key_pairs)}
    ).drop(*dim_cols)
    dim_df = dim_df.withColumns(
        {key: column(pair.dimension) for key, pair in zip(keys, key_pairs)}
    )
    dim_df = dim_df.drop(*fact_cols).filter(all_present(keys))
    if fits_broadcast(dim_df):
        return dim_df.join(fact_df, keys, "right").drop(*keys)

    if estimated_bytes(fact_df) < estimated_bytes(dim_df) and fits_broadcast(
        fact_df.select(keys)
    ):
        # An outer join cannot broadcast its preserved side, but a small fact table can prefilter the dimension.
        dim_df = dim_df.join(fact_df.select(keys).distinct(), keys, "semi")

    def resolve_hot_keys(df: DataFrame, precomputed_df: DataFrame | None) -> DataFrame:
        return (
            hot_keys(df, keys)
            if precomputed_df is None
            else precomputed_df.toDF(*keys, "_pieces")
        )

    hot_in_dimension = None if unique else resolve_hot_keys(dim_df, hot_in_dimension)
    fact_df, dim_df = _salt_and_replicate(
        fact_df, dim_df, resolve_hot_keys(fact_df, hot_in_facts), fact_id, "_fact_piece"
    )
    dim_df, keys = dim_df.drop("_pieces"), [*keys, "_fact_piece"]
    if hot_in_dimension is None or hot_in_dimension.isEmpty():
        return dim_df.join(fact_df, keys, "right").drop(*keys)

    dim_df, fact_df = _salt_and_replicate(
        dim_df, fact_df, hot_in_dimension, dimension_id, "_dimension_piece"
    )
    keys = [*keys, "_dimension_piece"]
    joined_df = dim_df.withColumn("_matched", F.lit(True)).join(fact_df, keys, "right")
    # A fact row is replicated only if its key has dimension rows, so unmatched replicas can be dropped.
    return joined_df.filter(F.col("_matched") | (F.col("_pieces") == 1)).drop(
        *keys, "_pieces", "_matched"
    )


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find the keys that would overload a task, with each key's salt count in ``_pieces``.

    A hot key exceeds the target row count per salt, so there are at most ``SALTS_PER_TASK`` hot keys per
    shuffle partition regardless of table size. The list affects how rows are distributed, never which
    rows a join returns, so a stale list is safe to use.

    In a large table a task sees most keys only once, so counting by key would shuffle nearly every
    row. Rows are counted by hash bucket instead. A hot key makes its bucket hot, and a second pass
    counts only the keys in hot buckets. Key columns that are expensive to reread are cached for that pass.
    """
    n_buckets = (
        BUCKETS_PER_SALT * SALTS_PER_TASK * shuffle_partitions(rows.sparkSession)
    )
    bucket = F.when(
        all_present(keys), F.pmod(F.xxhash64(*map(column, keys)), n_buckets)
    )
    rows = rows.select(*map(quoted, keys))
    with nullcontext() if is_parquet_scan(rows) else cached(rows):
        hot_buckets_df = _count_hot_keys(
            rows.withColumn("_bucket", bucket), ["_bucket"]
        )
        if hot_buckets_df.isEmpty():
            return _count_hot_keys(rows.limit(0), keys)
        flagged_df = rows.join(
            F.broadcast(hot_buckets_df), bucket == F.col("_bucket"), "left"
        )
        # Rows outside hot buckets get a null key, so they still contribute to the target row count per salt.
        candidate_keys = {
            key: F.when(F.col("_bucket").isNotNull(), column(key)) for key in keys
        }
        return _count_hot_keys(flagged_df.withColumns(candidate_keys), keys)


def _count_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts_df = rows.groupBy(*map(quoted, keys)).agg(F.count("*").alias("_n_rows"))
    # Materialize the result so that both sides of the join see exactly the same hot keys.
    return materialize_report(hot_keys_by_count(counts_df, keys, "_n_rows")).filter(
        all_present(keys)
    )


def hot_keys_by_count(counts: DataFrame, keys: Sequence[str], n_rows: str) -> DataFrame:
    """Compute :func:`hot_keys` from stored per-key counts in column ``n_rows``, without scanning the source."""
    total_salts = SALTS_PER_TASK * shuffle_partitions(counts.sparkSession)
    rows_per_salt = counts.agg(
        F.greatest(F.sum(column(n_rows)) / total_salts, F.lit(MIN_ROWS_PER_SALT))
    ).scalar()
    salt_counts_df = counts.select(
        *map(quoted, keys), F.ceil(column(n_rows) / rows_per_salt).alias("_pieces")
    )
    return salt_counts_df.filter(F.col("_pieces") > 1)


def bloom_filter_by_key(rows: DataFrame, key: str, lookup_df: DataFrame) -> DataFrame:
    """Keep rows whose ``key`` occurs in ``lookup_df``, plus some false positives, without shuffling ``rows``.

    The Bloom filter has at most ``BLOOM_FILTER_WORDS`` words, which bounds the broadcast size for any number
    of keys. Beyond tens of millions of keys, only the false positive rate grows. If ``lookup_df`` is much larger
    than ``rows``, building the filter costs about as much as it could save, so all rows with a non-null key pass.
    """
    non_null_df = rows.filter(column(key).isNotNull())
    if is_much_larger(lookup_df, rows):
        return non_null_df
    digest = F.xxhash64(column(key).try_cast(rows.schema[key].dataType))
    word_index = F.shiftrightunsigned(digest, 24) % BLOOM_FILTER_WORDS
    bits = (
        F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), _extract_bit_index(digest, i)
        )
        for i in range(4)
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter_df = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return non_null_df.join(F.broadcast(bloom_filter_df), might_contain, "semi")


def _extract_bit_index(digest: Column, place: int) -> Column:
    return F.shiftright(digest, 6 * place).bitwiseAND(63).cast("int")


def _salt_and_replicate(
    skewed_df: DataFrame,
    other_df: DataFrame,
    hot: DataFrame,
    id_col: str | None,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each ``skewed_df`` row, and replicate each ``other_df`` row for every salt of its key."""
    keys = hot.drop("_pieces").columns
    skewed_df, other_df = (
        df.join(F.broadcast(hot), keys, "left").fillna(1, "_pieces")
        for df in (skewed_df, other_df)
    )
    # Unlike a random salt, this hash is stable across task retries.
    salt_hash = F.xxhash64(column(id_col) if id_col else F.spark_partition_id())
    # Null keys never match, so their rows can go to any partition.
    salt = F.when(all_present(keys), F.pmod(salt_hash, "_pieces")).otherwise(salt_hash)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    return skewed_df.withColumn(salt_col, salt).drop("_pieces"), other_df.withColumn(
        salt_col, all_salts
    )


def semi_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key_pairs: Sequence[JoinKeyPair],
    *,
    fact_id: str | None = None,
) -> DataFrame:
    """Return each fact row with a dimension match once, handling skew like :func:`left_join`."""
    return _filter_by_match(
        fact_df, dim_df, key_pairs, fact_id, F.col("_found").isNotNull()
    )


def anti_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key_pairs: Sequence[JoinKeyPair],
    *,
    fact_id: str | None = None,
) -> DataFrame:
    """Return the fact rows with no dimension match, handling skew like :func:`left_join`."""
    return _filter_by_match(
        fact_df, dim_df, key_pairs, fact_id, F.col("_found").isNull()
    )


def _filter_by_match(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key_pairs: Sequence[JoinKeyPair],
    fact_id: str | None,
    condition: Column,
) -> DataFrame:
    keys_df = dim_df.select(
        *(column(pair.dimension).alias(pair.fact) for pair in key_pairs)
    ).distinct()
    renamed_pairs = [JoinKeyPair(pair.fact, pair.fact) for pair in key_pairs]
    joined_df = left_join(
        fact_df,
        keys_df.withColumn("_found", F.lit(True)),
        renamed_pairs,
        fact_id=fact_id,
        unique=True,
    )
    return joined_df.filter(condition).select(*map(quoted, fact_df.columns))
