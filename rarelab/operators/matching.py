"""Match statistics for candidate join keys between two tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import all_present, column
from rarelab.operators.joins import JoinKeyPair
from rarelab.sources.tables import create_local_df


def join_match_report(
    fact_df: DataFrame,
    dim_df: DataFrame,
    relations: Mapping[str, Sequence[JoinKeyPair]],
) -> DataFrame:
    """Report the ``left_join`` match counts for each named set of key pairs, without running the join.

    A low-cardinality key, such as a code with three values, produces nearly a cross join. To avoid this,
    rows are counted per key value on each side and the counts are multiplied. Each table is read once.
    ``n_joined_rows`` is null if it overflows a 64-bit integer.
    """
    all_pairs = list(
        dict.fromkeys(pair for key_pairs in relations.values() for pair in key_pairs)
    )
    key_aliases = {pair: f"key{index}" for index, pair in enumerate(all_pairs)}
    union_df = fact_df.select(
        *(column(pair.fact).alias(key) for pair, key in key_aliases.items()),
        F.lit(True).alias("is_fact"),
    ).union(
        dim_df.select(*(column(pair.dimension) for pair in all_pairs), F.lit(False))
    )
    combination_counts_df = union_df.groupBy(*key_aliases.values()).agg(
        F.count_if("is_fact").alias("n_facts"),
        F.count_if(~F.col("is_fact")).alias("n_dimension"),
    )

    def build_key_struct(relation: str, key_pairs: Sequence[JoinKeyPair]) -> Column:
        key_values = (
            F.when(F.lit(pair in key_pairs), F.col(key)).alias(key)
            for pair, key in key_aliases.items()
        )
        can_match = all_present(key_aliases[pair] for pair in key_pairs)
        return F.struct(
            F.lit(relation).alias("relation"), can_match.alias("can_match"), *key_values
        )

    key_counts_df = (
        combination_counts_df.select(
            F.inline(
                F.array(
                    *(build_key_struct(*relation) for relation in relations.items())
                )
            ),
            "n_facts",
            "n_dimension",
        )
        .groupBy("relation", "can_match", *key_aliases.values())
        .agg(
            F.sum("n_facts").alias("n_facts"), F.sum("n_dimension").alias("n_dimension")
        )
        .drop(*key_aliases.values())
    )
    zeros_df = create_local_df(
        fact_df.sparkSession,
        [(name, False, 0, 0) for name in relations],
        key_counts_df.schema,
    )
    n_facts = F.col("n_facts")
    n_dimension = F.col("n_dimension")
    n_matches = F.when(F.col("can_match"), n_dimension).otherwise(0)
    n_joined_rows = F.sum(
        n_facts.cast("decimal(18)")
        * F.greatest(n_matches, F.lit(1)).cast("decimal(18)")
    )

    def sum_if(count: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    return (
        key_counts_df.union(zeros_df)
        .groupBy("relation")
        .agg(
            sum_if(n_facts, n_matches >= 1).alias("n_matched"),
            sum_if(n_facts, n_matches >= 2).alias("n_multiple"),
            sum_if(n_facts, n_matches == 0).alias("n_unmatched"),
            n_joined_rows.try_cast("bigint").alias("n_joined_rows"),
            sum_if(n_dimension, (n_facts == 0) | (n_matches == 0)).alias("n_unused"),
        )
    )
