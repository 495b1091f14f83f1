"""A common interface to the three baseline classifiers, so jobs can swap and compare them."""

from __future__ import annotations

from pyspark.sql import Column

from rarelab.operators.linear import (
    fit_logistic,
    fit_naive_bayes,
    margin_or_null,
    drop_negative_features,
)
from rarelab.operators.sampling import TRAIN
from rarelab.operators.training import TrainingSet
from rarelab.operators.tree import fit_decision_tree

LOGISTIC, NAIVE_BAYES, TREE = CLASSIFIERS = ("logistic", "naive_bayes", "tree")


def fit_classifier(model_type: str, dataset: TrainingSet) -> Column:
    """Fit one of ``CLASSIFIERS`` on the training split of a dataset that is already split and encoded.

    Returns a log-odds expression for any row of the dataset. It is null if the training split lacks a class.
    """
    if model_type not in CLASSIFIERS:
        raise ValueError(
            f"unknown classifier {model_type!r}; choose from {', '.join(CLASSIFIERS)}"
        )
    train = dataset.side(TRAIN)
    if not train.counts.has_both:
        return margin_or_null(None)
    if model_type == NAIVE_BAYES:
        return fit_naive_bayes(drop_negative_features(dataset).side(TRAIN)).margin()
    return (
        fit_decision_tree(train) if model_type == TREE else fit_logistic(train)
    ).margin()
