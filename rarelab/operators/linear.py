"""Classifiers whose log-odds are linear in the features: logistic regression and naive Bayes.

Models are fitted with ``pyspark.ml`` and stored as named coefficients, so scoring is plain column
arithmetic that uses Spark's code generation and works on both batch and streaming DataFrames.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelab.functions.columns import all_finite, column, sigmoid
from rarelab.operators.balance import CLASSES
from rarelab.operators.rows import require_columns, with_opaque_columns
from rarelab.operators.training import TrainingSet
from rarelab.sources.folders import publishing
from rarelab.sources.tables import create_local_df

log = logging.getLogger(__name__)

DEFAULT_PENALTY = 0.01
# Tight enough for the coefficients, and not only the loss, to be the same under any partitioning.
TOLERANCE = 1e-7
MAX_ITERATIONS = 500

INTERCEPT = "intercept"
_TERMS_SCHEMA = "slot int, term string, coefficient double"


@dataclass(frozen=True)
class LinearModel:
    """A model of the positive class's log-odds, ``intercept + sum(coefficient * feature)``, on unscaled features."""

    coefficients: Mapping[str, float]
    intercept: float

    @classmethod
    def named(
        cls,
        coefficients: Sequence[float],
        intercept: float,
        names: Sequence[str] | None = None,
    ) -> LinearModel:
        """Build a model from coefficients and feature names, which default to the feature indices."""
        names = (
            [str(index) for index in range(len(coefficients))]
            if names is None
            else names
        )
        if not len(coefficients) == len(names) == len(set(names)):
            raise ValueError(
                f"{len(coefficients)} coefficients do not match the feature names {list(names)}"
            )
        return cls(dict(zip(names, map(float, coefficients))), float(intercept))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Load a model written by :meth:`save`."""
        *feature_rows, intercept_row = sorted(
            spark.read.schema(_TERMS_SCHEMA).parquet(path).collect()
        )
        return cls(
            {row.term: row.coefficient for row in feature_rows},
            intercept_row.coefficient,
        )

    @classmethod
    def resolve(cls, spark: SparkSession, model: LinearModel | str) -> LinearModel:
        """Return ``model`` unchanged, or load it if it is a path."""
        return model if isinstance(model, LinearModel) else cls.load(spark, model)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the terms as a small Parquet table, with the intercept last. Fails if ``path`` exists."""
        terms = [(index, *term) for index, term in enumerate(self.terms())]
        with publishing(spark, path) as staging_path:
            create_local_df(spark, terms, _TERMS_SCHEMA).coalesce(1).write.parquet(
                staging_path
            )

    def terms(self) -> list[tuple[str, float]]:
        """Return the (feature, coefficient) pairs, followed by the intercept."""
        return [*self.coefficients.items(), (INTERCEPT, self.intercept)]

    def margin(self) -> Column:
        """Build the log-odds expression, resolving feature columns by name."""
        products = (weight * column(name) for name, weight in self.coefficients.items())
        return sum(products, F.lit(self.intercept))

    def is_scorable(self) -> Column:
        """Check whether all of a row's features are non-null and finite."""
        return all_finite(self.coefficients)

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``margin``, ``probability`` and ``prediction``, all null for a row that is not scorable."""
        require_columns(df, self.coefficients, "model feature")
        return with_scores(df, F.when(self.is_scorable(), self.margin()))


def margin_or_null(model: LinearModel | BayesModel | None) -> Column:
    """Return the model's log-odds, or a null column if no model could be fitted."""
    return model.margin() if model else F.lit(None).cast("double")


def with_scores(df: DataFrame, margin: Column) -> DataFrame:
    """Add ``margin``, ``probability`` and ``prediction``, which is 1 when the probability exceeds 0.5."""
    return (
        with_opaque_columns(df, {"margin": margin})
        .withColumn("probability", sigmoid(F.col("margin")))
        .withColumn("prediction", (F.col("probability") > 0.5).cast("int"))
    )


def with_margin_by_group(
    df: DataFrame, group_col: str, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Add ``margin`` using each group's model, dropping groups without one. Models must use the same features."""
    features = next(iter(models.values())).coefficients
    terms = [
        (key, model.intercept, [model.coefficients[name] for name in features])
        for key, model in models.items()
    ]
    models_df = create_local_df(
        df.sparkSession,
        terms,
        f"{group_col} int, _intercept double, _weights array<double>",
    )
    products = (
        F.col("_weights")[index] * column(name) for index, name in enumerate(features)
    )
    joined_df = df.join(F.broadcast(models_df), group_col)
    return with_opaque_columns(
        joined_df, {"margin": sum(products, F.col("_intercept"))}
    ).drop("_intercept", "_weights")


def fit_logistic(
    training_set: TrainingSet,
    penalty: float = DEFAULT_PENALTY,
    *,
    weighted: bool = False,
    features: str = "features",
) -> LinearModel | None:
    """Fit L2-regularized logistic regression, or return None if a class is absent.

    The model minimizes the mean log-loss plus ``penalty / 2`` times the squared coefficients of the
    standardized features. The intercept is not regularized, and a constant feature gets a coefficient of 0.
    ``weighted`` applies balanced class weights, and ``features`` names the estimator's input column.
    """
    if not training_set.counts.has_both:
        return None
    estimator = LogisticRegression(
        family="binomial", regParam=penalty, tol=TOLERANCE, maxIter=MAX_ITERATIONS
    )
    if weighted:
        estimator.setWeightCol("weight")
    model = estimator.setFeaturesCol(features).fit(
        training_set.for_estimator(weighted=weighted, features=features)
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        log.warning(
            "The logistic fit has not converged in %d iterations; a higher penalty may help",
            MAX_ITERATIONS,
        )
    return LinearModel.named(
        model.coefficients.toArray(), model.intercept, training_set.feature_names
    )


@dataclass(frozen=True)
class BayesModel:
    """A multinomial naive Bayes model, holding each class's log-prior and feature log-probabilities."""

    features: Sequence[str]
    log_prior: Sequence[float]
    log_theta: Sequence[Sequence[float]]

    def parameters(self) -> list[tuple[int, str, float, float]]:
        """Return (label, feature, log-prior, log-probability) for each class and feature."""
        return [
            (label, feature, self.log_prior[label], log_prob)
            for label in CLASSES
            for feature, log_prob in zip(
                self.features, self.log_theta[label], strict=True
            )
        ]

    def margin(self) -> Column:
        """Build the log-odds expression, which preserves ranking when probabilities saturate at 0 or 1."""
        weights = [
            positive - negative
            for negative, positive in zip(*self.log_theta, strict=True)
        ]
        return LinearModel.named(
            weights, self.log_prior[1] - self.log_prior[0], self.features
        ).margin()


def fit_naive_bayes(
    training_set: TrainingSet, smoothing: float = 1.0
) -> BayesModel | None:
    """Fit multinomial naive Bayes on non-negative features, or return None if a class is absent."""
    if not training_set.counts.has_both:
        return None
    model = NaiveBayes(modelType="multinomial", smoothing=smoothing).fit(
        training_set.for_estimator()
    )
    return BayesModel(
        training_set.feature_names,
        model.pi.toArray().tolist(),
        model.theta.toArray().tolist(),
    )


def drop_negative_features(training_set: TrainingSet) -> TrainingSet:
    """Exclude features with any negative value, since naive Bayes treats features as counts."""
    numeric_cols = training_set.roles.numeric
    if not numeric_cols:
        return training_set
    minimums = training_set.rows.agg(
        *(F.min(column(name)) for name in numeric_cols)
    ).first()
    non_negative_cols = tuple(
        name
        for name, minimum in zip(numeric_cols, minimums)
        if minimum is None or minimum >= 0
    )
    return replace(
        training_set, roles=replace(training_set.roles, numeric=non_negative_cols)
    )


def thresholded_prediction(log_odds: Column, thresholds: tuple[float, float]) -> Column:
    """Predict the class with the higher probability-to-threshold ratio, choosing class 0 on a tie."""
    negative_threshold, positive_threshold = thresholds
    return (log_odds > math.log(positive_threshold / negative_threshold)).cast("int")
