"""Connected components via iterative joins; see Liu and Tarjan, "Simple Concurrent Labeling Algorithms" (2019)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.sources.folders import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    pairs: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``root``, the smallest id in its connected component.

    Roots themselves are omitted. Each task first contracts its local edges into star graphs, about
    ``edges_per_task`` at a time, which saves the iterations that short paths would need.

    In each iteration every vertex selects its smallest neighbour as its parent. The edge to the parent is
    then shortcut to the grandparent, and every other edge is rewired to the parents of its endpoints.
    Path lengths halve, the edge count never grows, and no adjacency lists are collected. Each iteration is
    materialized, which truncates the lineage and lets Spark split joins skewed by a high-degree root.
    """
    edges = pairs.select(
        F.greatest(*pairs.columns).alias("id"), F.least(*pairs.columns).alias("root")
    )
    edges = materialize(edges.filter(F.col("id") != F.col("root")))
    coalesced_df = edges.coalesce(1 + edges.count() // edges_per_task)
    edges = materialize(
        coalesced_df.mapInArrow(
            partial(_contract_edges, edges_per_task), "id bigint, root bigint"
        )
    )
    while True:
        parents_df = materialize(edges.groupBy("id").agg(F.min("root").alias("parent")))
        joined_df = edges.join(parents_df, "id").join(
            parents_df.toDF("root", "beyond"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("id")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("beyond", "root")
        has_changed = (src != F.col("id")) | (dst != F.col("root"))
        grouped_edges = joined_df.groupBy(
            F.greatest(src, dst).alias("id"), F.least(src, dst).alias("root")
        )
        updated_df = materialize(
            grouped_edges.agg(F.max(has_changed).alias("has_moved"))
        )
        edges = updated_df.filter(F.col("id") != F.col("root")).drop("has_moved")
        if updated_df.filter(
            F.col("has_moved") & (F.col("id") != F.col("root"))
        ).isEmpty():
            return edges


def _contract_edges(
    max_links: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["id"], batch["root"]]).astype(np.int64))
        if sum(map(len, buffer)) >= max_links:
            yield _to_star_edges(np.concatenate(buffer))
            buffer = []
    if buffer:
        yield _to_star_edges(np.concatenate(buffer))


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Connect each vertex directly to the smallest id reachable through the given edges."""
    ids, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parents = np.arange(len(ids))
    while len(endpoints):
        np.minimum.at(parents, endpoints.max(axis=1), endpoints.min(axis=1))
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    return pa.record_batch({"id": ids, "root": ids[parents]}).filter(
        ids != ids[parents]
    )
