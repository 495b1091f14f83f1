"""Quality classifier based on regularized quadratic discriminant analysis of text statistics.

Each class is a Gaussian whose covariance is shrunk towards the pooled covariance and a diagonal matrix; see
Friedman, "Regularized Discriminant Analysis" (1989). Fitting needs only sums, so it uses every labelled row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.llm.batches import Columns, with_text_metrics
from rarelab.llm.text_statistics import STATISTICS, statistics_matrix, text_statistics

# Variance floor, so that constant features still have a positive variance.
MIN_VARIANCE = 1e-4


class Gaussian(NamedTuple):
    """Multivariate normal distribution with the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Prior log-odds of good quality and, if both classes were seen in training, the (bad, good) densities."""

    prior_log_odds: float
    densities: tuple[Gaussian, Gaussian] | None

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of text statistics."""
        log_odds = np.full(len(features), self.prior_log_odds)
        for sign, (mean, whitener) in zip((-1, 1), self.densities or ()):
            mahalanobis = np.square((features - mean) @ whitener.T).sum(axis=1)
            log_odds += sign * (np.log(whitener.diagonal()).sum() - mahalanobis / 2)
        return np.exp(-np.logaddexp(0, -log_odds))


def quality_score(model: QualityModel, features: Column) -> Column:
    """Return the probability of good quality for a column produced by :func:`text_statistics`."""

    def score_rows(rows: pa.Array) -> pa.Array:
        return pa.array(
            model.probabilities(rows.flatten().to_numpy().reshape(-1, len(STATISTICS)))
        )

    return F.arrow_udf(score_rows, "double")(features)


def with_quality_scores(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add or replace the ``score`` column without a shuffle.

    The score depends only on the text. Null is scored as an empty string; duplicates are kept and score the same.
    """

    def score_texts(texts: pa.Array) -> Columns:
        return {"score": model.probabilities(statistics_matrix(texts))}

    return with_text_metrics(docs, text, score_texts, "score double")


def document_statistics(
    docs: DataFrame, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return only each document's key and ``statistics``, so that the join to labels need not carry the text."""
    return docs.select(column(key), text_statistics(column(text)).alias("statistics"))


def fit_quality_model(
    train_df: DataFrame,
    label: str = "quality",
    *,
    pooling: float = 0.1,
    shrinkage: float = 0.25,
) -> QualityModel:
    """Fit the model in a single aggregation over all rows with non-null ``statistics`` and a label of 0 or 1.

    ``pooling`` is the weight of the pooled covariance in each class covariance. ``shrinkage`` blends the
    result with the diagonal of overall variances, which keeps it invertible and robust to a single
    outlying feature. Null and other labels are ignored, and rows are not deduplicated. If either class is
    missing, every text is scored with the smoothed positive rate, which is 0.5 for empty input.
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must lie in [0, 1] and shrinkage in (0, 1]")
    moments = _class_moments(train_df.filter(column(label).isin(0, 1)), label)
    counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
    if not counts.all():
        return QualityModel(prior_log_odds, None)

    means, covariances = zip(*map(_mean_and_covariance, moments))
    pooled = np.average(covariances, axis=0, weights=counts)
    diagonal = np.diag(
        np.maximum(
            _mean_and_covariance(moments.sum(axis=0))[1].diagonal(), MIN_VARIANCE
        )
    )
    shrunk = (
        (1 - shrinkage) * ((1 - pooling) * cov + pooling * pooled)
        + shrinkage * diagonal
        for cov in covariances
    )
    whiteners = (np.linalg.inv(np.linalg.cholesky(cov)) for cov in shrunk)
    return QualityModel(prior_log_odds, tuple(map(Gaussian, means, whiteners)))


def _class_moments(train_df: DataFrame, label: str) -> np.ndarray:
    """Sum the outer products of (1, statistics) per class, giving the count, feature sums and cross products."""
    dim = len(STATISTICS) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((2, dim, dim))
        for batch in batches:
            rows = np.insert(
                batch["statistics"].flatten().to_numpy().reshape(-1, dim - 1),
                0,
                1.0,
                axis=1,
            )
            for class_label in (0, 1):
                class_rows = rows[batch["label"].to_numpy() == class_label]
                moments[class_label] += class_rows.T @ class_rows
        flat_indices = np.flatnonzero(moments)
        yield pa.record_batch(
            {"cell": flat_indices, "value": moments.flat[flat_indices]}
        )

    labelled_df = train_df.select(
        "statistics", column(label).cast("int").alias("label")
    ).dropna()
    sums_df = (
        labelled_df.mapInArrow(sum_partition, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    totals = np.zeros((2, dim, dim))
    for flat_idx, value in sums_df.collect():
        totals.flat[flat_idx] = value
    return totals


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
