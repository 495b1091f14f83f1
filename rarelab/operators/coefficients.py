"""Coefficient reports for linear models. Each report is empty if there is no model.

Coefficients are unstandardized, so their signs are comparable across features but their magnitudes are not.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.operators.linear import LinearModel
from rarelab.operators.training import TrainingSet
from rarelab.sources.tables import create_local_df

Ranking = list[tuple[str, float]]


def term_table(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Return one row per feature and one for the intercept."""
    return create_local_df(
        spark, model.terms() if model else [], "term string, coefficient double"
    )


def _rank_by_sign(
    model: LinearModel | None, top_n: int | None
) -> tuple[Ranking, Ranking]:
    """Return the positive and negative coefficients, each sorted by descending magnitude and then by name."""
    ranked = sorted(
        model.coefficients.items() if model else [],
        key=lambda term: (-abs(term[1]), term[0]),
    )
    return [term for term in ranked if term[1] > 0][:top_n], [
        term for term in ranked if term[1] < 0
    ][:top_n]


def signed_coefficients(
    spark: SparkSession, model: LinearModel | None, top_n: int | None = None
) -> DataFrame:
    """List positive coefficients descending, then negative ones ascending, with a zero-based ``position``.

    Zero coefficients and the intercept are excluded. ``top_n`` limits the number of rows per sign.
    """
    positive, negative = _rank_by_sign(model, top_n)
    rows = [(*term, position) for position, term in enumerate(positive + negative)]
    return create_local_df(
        spark, rows, "feature string, coefficient double, position int"
    )


def side_by_side_coefficients(
    spark: SparkSession, model: LinearModel | None, top_n: int | None = None
) -> DataFrame:
    """Arrange the positive and negative coefficients side by side for display.

    IDs are sequential across the positive and then the negative list. The shorter list is padded with nulls.
    """

    def to_cells(
        ranking: Ranking, sign: str, first_id: int
    ) -> list[tuple[int, str, str, float]]:
        numbered = enumerate(ranking, first_id)
        return [
            (term_id, name.replace("_", " "), sign, abs(value))
            for term_id, (name, value) in numbered
        ]

    positive, negative = _rank_by_sign(model, top_n)
    lines = zip_longest(
        to_cells(positive, "+", 1),
        to_cells(negative, "-", len(positive) + 1),
        fillvalue=(None,) * 4,
    )
    schema_template = (
        "{0}_id int, {0}_feature string, {0}_sign string, {0}_magnitude double"
    )
    return create_local_df(
        spark,
        [(line_no, *left, *right) for line_no, (left, right) in enumerate(lines, 1)],
        f"line_no int, {schema_template.format('pos')}, {schema_template.format('neg')}",
    )


def coefficient_stability(
    models: Sequence[LinearModel], population: TrainingSet
) -> DataFrame:
    """Summarize how each feature's coefficient varies across models fitted on samples of one population.

    ``verdict`` is ``'positive'`` or ``'negative'`` if all models agree on that sign, ``'unused'`` if the
    coefficient is always 0, and ``'unstable'`` otherwise. ``effect_per_sd`` is the mean change in
    log-odds per standard deviation of the feature, which is comparable across features.
    """
    terms = [term for model in models for term in model.coefficients.items()]
    coefficient = F.col("coefficient")
    stats_df = (
        create_local_df(
            population.rows.sparkSession, terms, "feature string, coefficient double"
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("n_models"),
            F.count_if(coefficient > 0).alias("n_positive"),
            F.count_if(coefficient < 0).alias("n_negative"),
            F.mean(coefficient).alias("mean_coefficient"),
            F.stddev(coefficient).alias("sd_coefficient"),
            F.min(coefficient).alias("min_coefficient"),
            F.max(coefficient).alias("max_coefficient"),
        )
    )
    stddev_df = population.rows.agg(
        *(F.stddev(column(name)).alias(name) for name in population.feature_names)
    )
    verdict = (
        F.when(F.col("n_positive") == F.col("n_models"), "positive")
        .when(F.col("n_negative") == F.col("n_models"), "negative")
        .when(F.col("n_positive") + F.col("n_negative") == 0, "unused")
        .otherwise("unstable")
    )
    return (
        stats_df.join(stddev_df.unpivot([], None, "feature", "deviation"), "feature")
        .withColumns(
            {
                "effect_per_sd": F.col("mean_coefficient") * F.col("deviation"),
                "verdict": verdict,
            }
        )
        .drop("deviation")
    )
