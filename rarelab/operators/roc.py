"""Exact ROC curves and AUC for datasets of any size.

Ranking requires a cumulative count over all scores, which an unpartitioned window would compute in a
single task. Instead, rows are first aggregated by distinct score, so ties add no cost, and the scores
are range-partitioned into buckets of roughly equal size (the ``band`` column). The cumulative count is
computed within each bucket, and only one row of totals per bucket is combined across buckets.

Labels are 1 and 0. Rows with any other label, or with a null or NaN score, are excluded.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelab.functions.columns import column, constant_array, unsigned_zero
from rarelab.operators.bins import quantile_edges, with_bins
from rarelab.operators.rows import sample_rows, with_opaque_columns
from rarelab.runtime import shuffle_partitions
from rarelab.sources.tables import create_local_df

METRIC_NAME = "areaUnderROC"
# Buckets are hash-partitioned across tasks, so balancing the load requires several buckets per task.
BUCKETS_PER_TASK = 4
MIN_BUCKETS = 256
# Above this bucket count, each task's quantile sketch would be nearly as large as its input.
MAX_SKETCHED_BUCKETS = 1000
SAMPLE_ROWS_PER_BUCKET = 100


def roc_auc(
    df: DataFrame,
    score: str,
    label: str = "label",
    by: Sequence[str] = (),
    cutoff: float | None = None,
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` per group, or as one row if ungrouped.

    The AUC is the probability that a positive outscores a negative, with ties counting as half. It is null
    if a class is absent. A ``cutoff`` adds ``true_positives`` and ``false_positives`` for scores above it.
    """
    score_counts_df = _aggregate_class_counts(
        _bucketize_scores(df, score, label, by), [*by, "band", "score"]
    )
    ascending_window = (
        Window.partitionBy("band", *by)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_outranked = (
        F.sum("n_negative").over(ascending_window) - F.col("n_negative") / 2
    )
    cutoff_metrics = (
        {}
        if cutoff is None
        else {"true_positives": "n_positive", "false_positives": "n_negative"}
    )
    bucket_totals_df = (
        score_counts_df.withColumn("wins", F.col("n_positive") * negatives_outranked)
        .withColumns(
            {
                name: F.when(F.col("score") > cutoff, F.col(count_col)).otherwise(0)
                for name, count_col in cutoff_metrics.items()
            }
        )
        .groupBy(*by, "band")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_positive", "n_negative", "wins", *cutoff_metrics)
            )
        )
    )
    return _combine_buckets(bucket_totals_df, by, list(cutoff_metrics))


def binned_roc_auc(
    df: DataFrame,
    score: str,
    label: str = "label",
    by: Sequence[str] = (),
    n_bins: int = 1000,
) -> DataFrame:
    """Approximate :func:`roc_auc` to within about ``1 / n_bins``, shuffling one row per bin instead of per score.

    Pairs within a bin count as ties. The bins are quantiles, so the error bound holds for any score distribution.
    """
    bin_counts_df = _aggregate_class_counts(
        _bucketize_scores(df, score, label, by, n_bins), [*by, "band"]
    )
    return _combine_buckets(
        bin_counts_df.withColumn(
            "wins", F.col("n_positive") * (F.col("n_negative") / 2)
        ),
        by,
    )


def roc_curve(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Return one ROC point per distinct score, with each class's count and rate at or above that ``threshold``."""
    bucketed_df = _bucketize_scores(df, score, label, by=())
    *offsets, totals = _compute_bucket_offsets(bucketed_df)
    return _curve_points(bucketed_df, offsets, totals)


def best_thresholds(
    df: DataFrame, score: str, fpr_limits: Sequence[float], label: str = "label"
) -> DataFrame:
    """Return the lowest-threshold :func:`roc_curve` point within each false positive rate limit, ``max_fpr``.

    A limit that even the highest score exceeds produces no row. Only two buckets per limit are shuffled and
    evaluated: the last one that starts within the limit and, in case its first point exceeds it, the previous one.
    """
    bucketed_df = _bucketize_scores(df, score, label, by=())
    *offsets, totals = _compute_bucket_offsets(bucketed_df)
    candidate_offsets = set()
    for limit in fpr_limits if totals.negatives_above else ():
        candidate_offsets.update(
            [
                offset
                for offset in offsets
                if offset.negatives_above / totals.negatives_above <= limit
            ][-2:]
        )
    max_fpr = F.explode(
        constant_array([float(limit) for limit in fpr_limits], "double")
    )
    candidates_df = bucketed_df.filter(
        F.col("band").isin([offset.band for offset in candidate_offsets])
    )
    points_df = _curve_points(
        candidates_df, sorted(candidate_offsets), totals
    ).withColumn("max_fpr", max_fpr)
    # Counts and rates never decrease as the threshold falls, so these aggregates all come from the same point.
    max_aggs = (
        F.max(name).alias(name)
        for name in ("true_positives", "false_positives", "tpr", "fpr")
    )
    return (
        points_df.filter(F.col("fpr") <= F.col("max_fpr"))
        .groupBy("max_fpr")
        .agg(F.min("threshold").alias("threshold"), *max_aggs)
        .withColumn(
            "precision",
            F.col("true_positives")
            / (F.col("true_positives") + F.col("false_positives")),
        )
    )


class _BucketOffset(NamedTuple):
    """Per-class counts of the rows that score above a bucket."""

    band: int
    positives_above: int
    negatives_above: int


def _compute_bucket_offsets(bucketed_df: DataFrame) -> list[_BucketOffset]:
    """Return each bucket's cumulative offset in descending score order, followed by the overall totals."""
    offsets, n_positive, n_negative = [], 0, 0
    for bucket in sorted(
        _aggregate_class_counts(bucketed_df, ["band"]).collect(), reverse=True
    ):
        offsets.append(_BucketOffset(bucket.band, n_positive, n_negative))
        n_positive = n_positive + bucket.n_positive
        n_negative = n_negative + bucket.n_negative
    return [*offsets, _BucketOffset(-1, n_positive, n_negative)]


def _curve_points(
    bucketed_df: DataFrame, offsets: Sequence[_BucketOffset], totals: _BucketOffset
) -> DataFrame:
    """Compute the ROC points for the given buckets."""
    offsets_df = create_local_df(
        bucketed_df.sparkSession,
        offsets,
        "band int, positives_above bigint, negatives_above bigint",
    )
    descending_window = (
        Window.partitionBy("band")
        .orderBy(F.desc("score"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _aggregate_class_counts(bucketed_df, ["band", "score"])
        .join(F.broadcast(offsets_df), "band")
        .select(
            F.col("score").alias("threshold"),
            (
                F.col("positives_above") + F.sum("n_positive").over(descending_window)
            ).alias("true_positives"),
            (
                F.col("negatives_above") + F.sum("n_negative").over(descending_window)
            ).alias("false_positives"),
        )
        .withColumn(
            "tpr", F.try_divide("true_positives", F.lit(totals.positives_above))
        )
        .withColumn(
            "fpr", F.try_divide("false_positives", F.lit(totals.negatives_above))
        )
    )


def _bucketize_scores(
    df: DataFrame, score: str, label: str, by: Sequence[str], n_bins: int = 0
) -> DataFrame:
    """Assign each score a quantile bucket, ``band``. Without ``n_bins``, the bucket count scales with parallelism."""
    scored_df = with_opaque_columns(
        df.filter(column(label).isin(0, 1)), {"_score": unsigned_zero(column(score))}
    )
    valid_df = scored_df.dropna(subset="_score").select(
        *by, F.col("_score").alias("score"), (column(label) == 1).alias("is_positive")
    )
    n_buckets = n_bins or max(
        MIN_BUCKETS, BUCKETS_PER_TASK * shuffle_partitions(df.sparkSession)
    )
    # Explicit bins affect the result, so they always use all rows. Buckets that only distribute work can use a sample.
    quantile_input_df = (
        valid_df
        if n_bins or n_buckets <= MAX_SKETCHED_BUCKETS
        else sample_rows(valid_df, SAMPLE_ROWS_PER_BUCKET * n_buckets)
    )
    bucketed_df = with_bins(
        valid_df, quantile_edges(quantile_input_df, ["score"], n_buckets), ["band"]
    )
    return bucketed_df.withColumn("band", F.col("band").cast("int"))


def _aggregate_class_counts(bucketed_df: DataFrame, by: Sequence[str]) -> DataFrame:
    is_positive = F.col("is_positive")
    return bucketed_df.groupBy(*by).agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
    )


def _combine_buckets(
    bucket_totals_df: DataFrame, by: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Combine bucket totals into the AUC, lowest first. A bucket's positives outrank all negatives in lower buckets."""

    def merge_bucket(acc: Column, bucket: Column) -> Column:
        return F.struct(
            (acc.n_positive + bucket.n_positive).alias("n_positive"),
            (acc.n_negative + bucket.n_negative).alias("n_negative"),
            (
                acc.wins
                + bucket.wins
                + bucket.n_positive * acc.n_negative.cast("double")
            ).alias("wins"),
        )

    # The collected list has one entry per bucket, regardless of the input row count.
    buckets = F.sort_array(
        F.collect_list(F.struct("band", "n_positive", "n_negative", "wins"))
    )
    initial_value = F.expr(
        "named_struct('n_positive', 0L, 'n_negative', 0L, 'wins', 0D)"
    )
    aggs = [
        F.aggregate(buckets, initial_value, merge_bucket).alias("all"),
        *(F.sum(name).alias(name) for name in sum_cols),
    ]
    totals_df = bucket_totals_df.groupBy(*by).agg(*aggs).select(*by, "all.*", *sum_cols)
    n_pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return totals_df.select(
        *by,
        "n_positive",
        "n_negative",
        F.try_divide("wins", n_pairs).alias("auc"),
        *sum_cols,
    )
