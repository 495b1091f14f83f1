"""Column completeness and cardinality profiling.

Only null counts as missing; NaN and empty strings are values. Reports are built from a *presence* table of
non-null counts, with one row per group: ``n_rows``, and ``columns``, an array of ``(n_present, feature)`` per column.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.operators.joins import JoinKeyPair, joined_columns
from rarelab.sources.tables import create_local_df

# A HyperLogLog sketch of 2**13 registers takes 8 kB and has a standard error of 1.2%.
SKETCH_BITS = 13
# Per-task sketches are first merged into this many groups, so no single task has to read them all.
SKETCH_GROUPS = 256


def _counts_to_array(counts: Mapping[str, Column]) -> Column:
    entries = (
        F.struct(n.alias("n_present"), F.lit(name).alias("feature"))
        for name, n in counts.items()
    )
    return F.array(*entries).alias("columns")


def presence(df: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count the non-null values of all columns in one pass. Also supports streaming DataFrames."""
    counts = {name: F.count(column(name)) for name in df.columns}
    return df.groupBy(*by).agg(F.count("*").alias("n_rows"), _counts_to_array(counts))


def joined_non_null_counts(
    fact_df: DataFrame,
    dim_df: DataFrame,
    key_pairs: Sequence[JoinKeyPair],
    by: Sequence[str] = (),
    skip: Sequence[str] = (),
) -> DataFrame:
    """Compute :func:`presence` for ``left_join(fact_df, dim_df, key_pairs)`` without a row-level join.

    A value appears in the join once per matching row, so each side is pre-aggregated to counts per key
    and the counts are multiplied. This avoids shuffling text values and reduces each hot key to one row.
    ``by`` lists the fact columns to group by, and ``skip`` the columns to exclude from the counts.
    """
    fact_cols, dim_cols = (
        [name for name in names if name not in skip]
        for names in joined_columns(fact_df, dim_df, key_pairs)
    )
    count_aliases = {
        name: f"_present{index}" for index, name in enumerate(dim_cols + fact_cols)
    }
    keys = [f"_key{index}" for index in range(len(key_pairs))]

    def count_by_key(
        df: DataFrame, group_cols: Sequence[str], cols: Sequence[str], size_col: str
    ) -> DataFrame:
        grouped = df.groupBy(
            *(
                column(name).alias(alias)
                for name, alias in zip(group_cols, [*keys, *by])
            )
        )
        return grouped.agg(
            F.count("*").alias(size_col),
            *(F.count(column(c)).alias(count_aliases[c]) for c in cols),
        )

    joined_df = count_by_key(
        fact_df, [*(pair.fact for pair in key_pairs), *by], fact_cols, "_n_facts"
    ).join(
        count_by_key(
            dim_df, [pair.dimension for pair in key_pairs], dim_cols, "_n_partners"
        ),
        keys,
        "left",
    )

    def sum_product(count_col: str, multiplier_col: str) -> Column:
        return F.expr(f"coalesce(sum({count_col} * coalesce({multiplier_col}, 1)), 0)")

    counts = {name: sum_product(count_aliases[name], "_n_facts") for name in dim_cols}
    counts |= {
        name: sum_product(count_aliases[name], "_n_partners") for name in fact_cols
    }
    return joined_df.groupBy(*by).agg(
        sum_product("_n_facts", "_n_partners").alias("n_rows"), _counts_to_array(counts)
    )


def total_non_null_counts(counts_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Sum a presence table across groups on the driver. Intended for a few groups, such as classes."""
    groups, totals = counts_df.collect(), Counter()
    for group in groups:
        totals.update({entry.feature: entry.n_present for entry in group["columns"]})
    total_row = sum(group.n_rows for group in groups), [
        {"n_present": totals[name], "feature": name} for name in features
    ]
    schema = "n_rows bigint, columns array<struct<n_present: bigint, feature: string>>"
    return create_local_df(counts_df.sparkSession, [total_row], schema)


def completeness(
    counts_df: DataFrame, *, most_complete_first: bool = False
) -> DataFrame:
    """Explode a presence table into one row per group and column, ranked by completeness.

    ``position`` is 1-based, with the least complete column first by default and ties broken by name.
    ``present_fraction`` is null if there are no rows.
    """
    sign = -1 if most_complete_first else 1
    sort_keys = F.transform(
        "columns",
        lambda c: F.struct((sign * c.n_present).alias("key"), c.feature.alias("name")),
    )
    group_cols = counts_df.drop("n_rows", "columns").columns
    ranked_df = counts_df.select(
        *group_cols,
        "n_rows",
        F.posexplode(F.sort_array(sort_keys)).alias("index", "entry"),
    )
    n_present = F.abs("entry.key")
    return ranked_df.select(
        *group_cols,
        F.col("entry.name").alias("feature"),
        "n_rows",
        n_present.alias("n_present"),
        (F.col("n_rows") - n_present).alias("n_null"),
        F.try_divide(n_present, "n_rows").alias("present_fraction"),
        (F.col("index") + 1).alias("position"),
    )


def most_complete(
    counts_df: DataFrame, n_columns: int, fraction: float = 0.2
) -> DataFrame:
    """Report the ``floor(fraction * n_columns)`` most complete columns of a presence table."""
    top_n = math.floor(Fraction(str(fraction)) * n_columns)
    return completeness(counts_df, most_complete_first=True).filter(
        F.col("position") <= top_n
    )


def completeness_gap(
    counts_df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """Compare each feature's non-null fraction between classes, given a presence table grouped by label.

    A large gap indicates target leakage: the column is populated because of the outcome and must not be trained on.
    """

    def get_non_null_fraction(label: int) -> Column:
        return F.max(F.when(column(label_col) == label, F.col("present_fraction")))

    features_df = create_local_df(
        counts_df.sparkSession, [(name,) for name in features], "feature string"
    )
    return (
        completeness(counts_df)
        .filter(F.col("feature").isin(*features))
        .unionByName(features_df, allowMissingColumns=True)
        .groupBy("feature")
        .agg(
            get_non_null_fraction(1).alias("present_positive"),
            get_non_null_fraction(0).alias("present_negative"),
        )
        .withColumn("gap", F.col("present_positive") - F.col("present_negative"))
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate each column's distinct non-null count as ``approx_distinct``, using a fixed-size HyperLogLog sketch."""

    def build_sketch(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashes = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.hll_sketch_agg(hashes, SKETCH_BITS).alias(name)

    def estimate_distinct(name: str) -> Column:
        n_distinct = F.hll_sketch_estimate(F.hll_union_agg(column(name)))
        return F.struct(
            F.lit(name).alias("feature"), n_distinct.alias("approx_distinct")
        )

    sketches_df = df.groupBy(F.spark_partition_id() % SKETCH_GROUPS).agg(
        *map(build_sketch, columns)
    )
    return sketches_df.agg(
        F.array(*map(estimate_distinct, columns)).alias("columns")
    ).select(F.inline("columns"))
