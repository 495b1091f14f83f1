"""Supervised binning: candidate decision tree split thresholds for each numeric feature."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column, unsigned_zero
from rarelab.operators.bins import quantile_edges, with_bins

BUCKETS_PER_BIN = 4


def split_thresholds(
    rows: DataFrame, names: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Return up to ``n_bins - 1`` ascending thresholds per numeric feature, each an observed value.

    One pass computes each class's count, min and max in fine-grained quantile buckets, so a class boundary
    is found exactly even within a bucket. Half of the thresholds are the best Gini splits. The
    rest bisect the largest bins to capture feature interactions.
    """
    if not names:
        return {}
    bucket_cols = [f"_band{index}" for index in range(len(names))]
    bucketed_df = with_bins(
        rows, quantile_edges(rows, names, BUCKETS_PER_BIN * n_bins), bucket_cols
    )
    feature_structs = (
        F.struct(F.col(b).alias("band"), unsigned_zero(column(n)).alias("value"))
        for n, b in zip(names, bucket_cols)
    )
    grouped = bucketed_df.select(
        "label", F.posexplode(F.array(*feature_structs))
    ).groupBy("pos", "col.band", "label")
    stats_by_feature = defaultdict(list)
    for index, _, label, *stats in grouped.agg(
        F.min("col.value"), F.max("col.value"), F.count("*")
    ).collect():
        stats_by_feature[index].append((*stats, label))
    return {
        name: _choose_thresholds(
            *_merge_overlapping_ranges(stats_by_feature[index]), n_bins - 1
        )
        for index, name in enumerate(names)
    }


def _merge_overlapping_ranges(
    bucket_stats: Iterable[tuple[float, float, int, int]],
) -> tuple[list[float], np.ndarray]:
    """Merge overlapping value ranges. Return each range's upper bound and the cumulative class counts below it."""
    upper_bounds, counts = [], [[0, 0]]
    for low, high, n_rows, label in sorted(bucket_stats):
        if not upper_bounds or low > upper_bounds[-1]:
            upper_bounds.append(high)
            counts.append([0, 0])
        upper_bounds[-1] = max(upper_bounds[-1], high)
        counts[-1][label] += n_rows
    return upper_bounds, np.cumsum(counts, axis=0, dtype=float)


def _choose_thresholds(
    upper_bounds: list[float], cumulative_counts: np.ndarray, max_splits: int
) -> list[float]:
    boundaries = [0, len(upper_bounds)]
    for cost_fn, target_splits in (
        (_impurity, (max_splits + 1) // 2),
        (_bin_size_cost, max_splits),
    ):
        while len(boundaries) - 2 < target_splits:
            gain, split_index = max(
                _find_best_split(cumulative_counts, start, end, cost_fn)
                for start, end in pairwise(boundaries)
            )
            if gain <= 0:
                break
            boundaries = sorted([*boundaries, split_index])
    return [upper_bounds[split_index - 1] for split_index in boundaries[1:-1]]


def _find_best_split(
    cumulative_counts: np.ndarray,
    start: int,
    end: int,
    cost_fn: Callable[[np.ndarray], np.ndarray],
) -> tuple[float, int]:
    candidates = cumulative_counts[start + 1 : end]
    if not len(candidates):
        return 0.0, start
    gains = (
        cost_fn(cumulative_counts[end] - cumulative_counts[start])
        - cost_fn(candidates - cumulative_counts[start])
        - cost_fn(cumulative_counts[end] - candidates)
    )
    return gains.max(), start + 1 + int(gains.argmax())


def _impurity(counts: np.ndarray) -> np.ndarray:
    return counts.prod(axis=-1) / counts.sum(axis=-1)


def _bin_size_cost(counts: np.ndarray) -> np.ndarray:
    return counts.sum(axis=-1) ** 2
