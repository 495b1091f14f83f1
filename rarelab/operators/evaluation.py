"""Model evaluation on held-out data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.functions.draws import deterministic_uniform
from rarelab.operators.balance import ClassCounts, count_classes_by
from rarelab.operators.linear import fit_logistic, with_margin_by_group
from rarelab.operators.roc import roc_auc
from rarelab.operators.rows import with_opaque_columns
from rarelab.operators.sampling import TEST
from rarelab.operators.training import TrainingSet
from rarelab.runtime import run_in_parallel
from rarelab.sources.folders import materialize
from rarelab.sources.tables import create_local_df

# Identifies a score, for example by model type or regularization penalty.
ScoreName = str | float


def auc_by_split(
    data: TrainingSet, scores: Mapping[ScoreName, Column]
) -> dict[tuple[ScoreName, str], float | None]:
    """Compute the exact AUC of each score in each split, sharing the passes over ``data``.

    A (score, split) pair with no scored rows is omitted.
    """
    df, score_structs = data.rows, []
    for index, (name, score) in enumerate(scores.items()):
        df = with_opaque_columns(df, {f"_score{index}": score})
        score_structs.append(
            F.struct(F.lit(name).alias("model"), F.col(f"_score{index}").alias("score"))
        )
    scored_df = df.select("split", "label", F.inline(F.array(*score_structs)))
    return {
        (row.model, row.split): row.auc
        for row in roc_auc(scored_df, "score", by=["model", "split"]).collect()
    }


def held_out_auc(data: TrainingSet, score: Column) -> float | None:
    """Return the exact AUC on the test split, or None if it lacks a class or has no scores."""
    return (
        roc_auc(data.side(TEST).rows.select("label", score.alias("score")), "score")
        .first()
        .auc
    )


def held_out_metrics(
    data: TrainingSet, margin: Column
) -> tuple[float | None, float | None]:
    """Return the test split's exact AUC and recall, predicting positive above a probability of 0.5."""
    metrics = roc_auc(
        data.side(TEST).rows.select("label", margin.alias("score")), "score", cutoff=0.0
    ).first()
    return metrics.auc, (
        metrics.true_positives / metrics.n_positive if metrics.n_positive else None
    )


def split_report(data: TrainingSet, score: Column) -> DataFrame:
    """Report ``n_rows``, ``n_positive`` and the score's ``auc``, with one row each for train and test."""
    aucs = auc_by_split(data, {"model": score})
    report_rows = [
        (split, counts.n_labelled, counts.n_positive, aucs.get(("model", split)))
        for split, counts in data.split_counts.items()
    ]
    return create_local_df(
        data.rows.sparkSession,
        report_rows,
        "split string, n_rows bigint, n_positive bigint, auc double",
    )


def cross_validate(
    data: TrainingSet, n_folds: int, seed: int, keys: Sequence[str]
) -> DataFrame:
    """Cross-validate logistic regression and report the AUC per fold. Rows with equal keys share a fold."""
    fold = F.col("fold")
    df = data.rows.withColumn(
        "fold", F.floor(n_folds * deterministic_uniform("fold", seed, keys)).cast("int")
    )
    observed_counts = count_classes_by(df, "label", "fold")
    fold_counts = {i: observed_counts.get(i, ClassCounts()) for i in range(n_folds)}
    train_counts = {
        i: sum((fold_counts[j] for j in fold_counts if j != i), ClassCounts())
        for i in fold_counts
    }
    training_sets = {
        i: TrainingSet(df.filter(fold != i), data.roles, train_counts[i])
        for i in fold_counts
    }
    return _fit_and_test(df, "fold", fold_counts, training_sets)


def sliding_backtest(data: TrainingSet, time_col: str, train_months: int) -> DataFrame:
    """Report each calendar month's AUC for a logistic model fitted on the preceding ``train_months`` months.

    The data is first materialized and partitioned by month, so each fit reads only the partitions it
    needs. Rows with a null ``time_col`` are dropped.
    """
    timestamp = column(time_col)
    month = F.col("_month")
    df = data.rows.filter(timestamp.isNotNull()).withColumn(
        "_month", 12 * F.year(timestamp) + F.month(timestamp) - 1
    )
    partitioned_df = materialize(df.drop(time_col), partition_by=["_month"])
    month_counts = count_classes_by(partitioned_df, "label", "_month")

    def build_training_set(test_month: int) -> TrainingSet:
        prior_months = range(test_month - train_months, test_month)
        counts = sum(
            (month_counts.get(m, ClassCounts()) for m in prior_months), ClassCounts()
        )
        return TrainingSet(
            partitioned_df.filter(month.isin(*prior_months)), data.roles, counts
        )

    report_df = _fit_and_test(
        partitioned_df,
        "_month",
        month_counts,
        {m: build_training_set(m) for m in month_counts},
    )
    month_start = F.make_date(F.floor(month / 12), F.pmod(month, 12) + 1, F.lit(1))
    return report_df.withColumn("_month", month_start).withColumnRenamed(
        "_month", "month_start"
    )


def _fit_and_test(
    df: DataFrame,
    fold_col: str,
    fold_counts: Mapping[int, ClassCounts],
    training_sets: Mapping[int, TrainingSet],
) -> DataFrame:
    """Fit one model per fold, score each fold with its own model and compute all AUCs together."""
    valid_folds = [
        i
        for i, counts in fold_counts.items()
        if counts.has_both and training_sets[i].counts.has_both
    ]
    models = run_in_parallel(
        df.sparkSession, lambda i: fit_logistic(training_sets[i]), valid_folds
    )
    aucs = {}
    if models:
        scored_df = with_margin_by_group(df, fold_col, dict(zip(valid_folds, models)))
        aucs = dict(
            roc_auc(scored_df, "margin", by=[fold_col])
            .select(fold_col, "auc")
            .collect()
        )
    report_rows = [
        (
            i,
            training_sets[i].counts.n_labelled,
            counts.n_labelled,
            counts.n_positive,
            aucs.get(i),
        )
        for i, counts in sorted(fold_counts.items())
    ]
    schema = f"{fold_col} int, n_train bigint, n_test bigint, n_test_positive bigint, auc double"
    return create_local_df(df.sparkSession, report_rows, schema)
