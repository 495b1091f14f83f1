"""Audit column value consistency between two joined sources."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import column, equality_flag, quoted
from rarelab.operators.joins import JoinKeyPair, left_join, shared_keys
from rarelab.operators.rows import require_columns, require_known_columns
from rarelab.sources.database import DEFAULT_SLICES, Database, open_source
from rarelab.sources.folders import (
    freeing_intermediates,
    materialize,
    publishing,
    write_table,
)


@freeing_intermediates()
def audit_link(
    spark: SparkSession,
    dimension: str,
    facts: str,
    keys: Sequence[str],
    compare: str,
    output: str,
    *,
    drop: Sequence[str] = (),
    strict: bool = False,
    flag: str = "agrees",
    database: Database | None = None,
    slices: int = DEFAULT_SLICES,
) -> DataFrame:
    """Left join the fact table to the dimension table and flag whether the compared columns match.

    The sources are Parquet paths, or table names if ``database`` is given. Row IDs are not required.
    ``compare`` and each entry in ``keys`` take the form ``dimension_column=fact_column``, or a single
    column name shared by both tables. Names must be lowercase. The flag is 1 when both values are
    non-null and equal. For other columns present in both tables, the dimension's column is kept.
    With ``strict``, an unknown column in ``drop`` raises an error.

    Writes all rows to ``<output>/linked`` and mismatches to ``<output>/disagreeing``. Returns the linked table.
    """
    key_pairs = list(map(_parse_key_pair, keys))
    compare_pair = _parse_key_pair(compare)
    required_cols_by_source = list(zip(*key_pairs, compare_pair))
    dfs = [
        open_source(spark, source, database, slice_by=required_cols, slices=slices)
        for source, required_cols in zip((dimension, facts), required_cols_by_source)
    ]
    if strict:
        require_known_columns(drop, *dfs)
    output_cols = dict.fromkeys(
        c
        for c in shared_keys(key_pairs) + dfs[0].columns + dfs[1].columns
        if c not in drop
    )

    def prepare_join_input(
        df: DataFrame, required_cols: Sequence[str], compare_alias: str
    ) -> DataFrame:
        require_columns(df, required_cols, "key or compared")
        pruned_df = df.withColumn(compare_alias, column(required_cols[-1])).drop(
            *set(drop).difference(required_cols)
        )
        # The join scans each input more than once, so materialize to avoid repeated database reads.
        return materialize(pruned_df) if database else pruned_df

    with publishing(spark, output) as staging_dir:
        dim_df, fact_df = map(
            prepare_join_input, dfs, required_cols_by_source, ("_expected", "_found")
        )
        match_flag = equality_flag(F.col("_expected"), F.col("_found")).alias(flag)
        linked_df = write_table(
            left_join(fact_df, dim_df, key_pairs).select(
                *map(quoted, output_cols), match_flag
            ),
            f"{staging_dir}/linked",
        )
        write_table(linked_df.filter(column(flag) == 0), f"{staging_dir}/disagreeing")
    return spark.read.schema(linked_df.schema).parquet(f"{output}/linked")


def _parse_key_pair(text: str) -> JoinKeyPair:
    dimension_col, _, fact_col = text.partition("=")
    return JoinKeyPair(dimension_col, fact_col or dimension_col)
