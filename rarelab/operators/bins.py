"""Discretize numeric columns into ordered, approximately equal-frequency bins."""

from __future__ import annotations

import math
import sys
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column, constant_array, unsigned_zero

# Maximum rank error of a bin edge, as a fraction of the bin size.
EDGE_ERROR = 0.1


def quantile_edges(
    df: DataFrame, columns: Sequence[str], n_bins: int
) -> dict[str, list[float]]:
    """Compute ascending upper edges of about ``n_bins`` bins per column, using a quantile sketch of all rows.

    A value frequent enough to span several quantiles gets its own bin, which keeps the other bins
    small.
    """
    if n_bins < 2:
        raise ValueError(f"there must be at least two bins, not {n_bins}")
    if not columns:
        return {}
    probs = constant_array([i / n_bins for i in range(1, n_bins)], "double")
    accuracy = round(n_bins / EDGE_ERROR)
    quantiles_df = df.agg(
        *(
            F.approx_percentile(column(name).cast("double"), probs, accuracy)
            for name in columns
        )
    )
    column_quantiles = [quantiles or [] for quantiles in quantiles_df.collect()[0]]
    edges = {}
    for name, quantiles in zip(columns, column_quantiles, strict=True):
        tie_edges = [
            math.nextafter(value, -math.inf)
            for value, n in Counter(quantiles).items()
            if n > 1
        ]
        edges[name] = sorted(
            {edge for edge in quantiles + tie_edges if _can_split_above(edge)}
        )
    return edges


def _can_split_above(edge: float) -> bool:
    return -math.inf < edge and _next_float(edge) < math.inf


def _next_float(edge: float) -> float:
    return math.nextafter(edge, math.inf) + 0.0


def with_bins(
    df: DataFrame, edges: Mapping[str, Sequence[float]], output_cols: Sequence[str]
) -> DataFrame:
    """Add each column's bin index as a double: the number of its edges strictly below the value."""
    if not edges:
        return df
    input_cols = {
        f"_unbinned{index}": unsigned_zero(column(name))
        for index, name in enumerate(edges)
    }
    # Bucketizer uses left-closed intervals and requires at least two buckets.
    inner_splits = (
        list(map(_next_float, bounds)) or [-sys.float_info.max]
        for bounds in edges.values()
    )
    splits = [[-math.inf, *bounds, math.inf] for bounds in inner_splits]
    bucketizer = Bucketizer(
        inputCols=list(input_cols), outputCols=list(output_cols), splitsArray=splits
    )
    return bucketizer.transform(df.withColumns(input_cols)).drop(*input_cols)
