"""Near-duplicate clustering with bottom-k sketches, without enumerating all pairs in large groups.

1. Deduplicate texts with identical shingle sets to a single representative.
2. Apply prefix filtering: index each sketch by just enough of its rarest values that any two sketches
   that could pass the filter share a posting list. This keeps frequent shingles out of the index.
3. Partition candidates into bounded-size blocks. Two blocks that share a posting list form a tile.
   For each tile, one task filters pairs by their union sketches, verifies the remaining pairs against
   the full shingle sets, and returns only a spanning forest.
4. For oversized posting lists, compare consecutive blocks first. This merges a large group of near
   duplicates into one known cluster, so the full search that follows can skip all tiles within it.

The cost is linear in the size of a duplicate group. It is quadratic only for texts that share more than
half of their shingles but belong to different clusters, and even that work is distributed across tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column, quoted
from rarelab.llm.batches import from_binary_array, with_text_metrics
from rarelab.llm.components import connected_components
from rarelab.llm.sketches import SimilarityConfig, component_roots
from rarelab.runtime import session_settings
from rarelab.sources.folders import materialize

BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 1 << 20

_SKETCHES_SCHEMA = "n_shingles bigint, digest binary, sketch array<bigint>"
_SHINGLE_SETS_SCHEMA = "digest binary, shingles binary"
# Every step is materialized, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_documents: int = BLOCK_DOCUMENTS,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the cluster) and ``kept`` per row.

    Word comparison is ASCII case-insensitive, and a text shorter than the shingle size counts as one
    shingle. Rows with no words or a null key never match and are always kept. Rows sharing a key are treated
    as one document, and all are returned. Empty input returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        column(key).cast("bigint").alias("id"), column(text).alias("text")
    )
    with session_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        sketches = materialize(
            with_text_metrics(texts, "text", similarity.measure, _SKETCHES_SCHEMA).drop(
                "text"
            )
        )
        is_eligible = (F.col("n_shingles") > 0) & F.col("id").isNotNull()
        sketch_aggs = [F.first(name).alias(name) for name in ("n_shingles", "sketch")]
        deduped = materialize(
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min("id").alias("id"), *sketch_aggs)
        )
        candidates = _find_candidates(deduped, similarity)
        sets = with_text_metrics(
            texts.join(candidates, "id", "semi"),
            "text",
            similarity.measure,
            _SHINGLE_SETS_SCHEMA,
        )
        sets = materialize(sets.select("digest", "shingles").dropDuplicates(["digest"]))
        with_roots = deduped.join(
            _TileSearch(candidates, sets, similarity, block_documents).components(),
            "id",
            "left",
        )
        clusters = materialize(
            with_roots.select("digest", F.coalesce("root", "id").alias("root"))
        )
    component_id = F.when(is_eligible, F.col("root")).otherwise(F.col("id"))
    return sketches.join(clusters, "digest", "left").select(
        F.col("id").alias("doc_id"),
        "n_shingles",
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows that :func:`cluster_near_duplicates` marks as kept, with all their columns.

    Rows with the same key and text are deduplicated. Rows with a null key are all preserved.
    """
    grouped = cluster_near_duplicates(docs, similarity, key=key, text=text).groupBy(
        "doc_id"
    )
    doc_status = grouped.agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("n_rows")
    )
    duplicates = materialize(
        doc_status.filter(~F.col("kept") | (F.col("n_rows") > 1))
    ).alias("exceptions")
    rows = docs.alias("docs")
    join_condition = F.col(f"docs.{quoted(key)}") == F.col("exceptions.doc_id")
    unique_rows = rows.join(duplicates, join_condition, "anti")
    repeated_keys = duplicates.filter("kept")
    if repeated_keys.isEmpty():
        return unique_rows
    return unique_rows.union(
        rows.join(repeated_keys, join_condition, "semi").dropDuplicates([key, text])
    )


def _find_candidates(
    representatives: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return representatives that share a posting list, with their shared ``lists`` and the longest as ``home``."""
    sketch_values = representatives.select(
        "digest", "n_shingles", F.explode("sketch").alias("value")
    )
    # Joining against materialized counts lets Spark split skewed partitions for very frequent values.
    shared = sketch_values.join(_shared_values(sketch_values), "value").groupBy(
        "digest", "n_shingles"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "value")))["value"]
    min_overlap = F.least(
        F.lit(similarity.min_agreement),
        F.floor((similarity.percent * F.col("n_shingles") + 99) / 100),
    )
    # Sketches sharing ``min_overlap`` values still share one after each drops its ``min_overlap - 1`` most frequent.
    prefix = F.slice(
        rarest_first,
        1,
        F.greatest(F.count("*") - min_overlap + 1, F.lit(0)).cast("int"),
    )
    postings = materialize(
        shared.agg(prefix.alias("listed")).select(
            "digest", F.explode("listed").alias("value")
        )
    )
    shared_lists = (
        postings.join(_shared_values(postings), "value")
        .groupBy("digest")
        .agg(
            F.collect_list("value").alias("lists"),
            F.max(F.struct("count", "value"))["value"].alias("home"),
        )
    )
    return materialize(representatives.join(shared_lists, "digest"))


def _shared_values(postings: DataFrame) -> DataFrame:
    return materialize(postings.groupBy("value").count().filter(F.col("count") > 1))


@dataclass(frozen=True)
class _TileSearch:
    """Tiled similarity search over the candidates, verified against their full shingle ``sets``."""

    candidates: DataFrame
    sets: DataFrame
    similarity: SimilarityConfig
    block_documents: int

    def components(self) -> DataFrame:
        """Return the ``id`` and connected component ``root`` of each matched candidate."""
        singletons = self.candidates.withColumns(
            {"label": F.col("id"), "family": F.lit(None).cast("bigint")}
        )
        members = self._blocks(singletons)
        oversized = members.filter(F.col("pieces") > 1)
        if oversized.isEmpty():
            return connected_components(self._links(members, _candidate_tiles(members)))

        next_block = F.xxhash64("group", F.pmod(F.col("piece") + 1, "pieces"))
        adjacent_pairs = oversized.select(
            F.least("block", next_block), F.greatest("block", next_block)
        )
        tiles = (
            _candidate_tiles(oversized.filter(F.col("piece") == 0))
            .union(adjacent_pairs)
            .distinct()
        )
        roots = connected_components(self._links(oversized, tiles))

        labelled = (
            self.candidates.join(roots, "id", "left")
            .withColumn("label", F.coalesce("root", "id"))
            .drop("root")
        )
        large_clusters = self._overfull(labelled, "label").select(
            "label", F.col("label").alias("family")
        )
        members = self._blocks(labelled.join(large_clusters, "label", "left"))
        return connected_components(
            self._links(members, _candidate_tiles(members)).union(roots)
        )

    def _overfull(self, df: DataFrame, group_col: str) -> DataFrame:
        """Return groups that exceed a block's document or shingle limit, with the blocks needed as ``pieces``."""
        load_factor = F.greatest(
            F.count("*") / self.block_documents, F.sum("n_shingles") / BLOCK_SHINGLES
        )
        return materialize(
            df.groupBy(group_col)
            .agg(F.ceil(load_factor).alias("pieces"))
            .filter(F.col("pieces") > 1)
        )

    def _blocks(self, df: DataFrame) -> DataFrame:
        """Assign each row a ``block`` based on its large cluster (``family``), or else its ``home`` posting list."""
        grouped = df.withColumn(
            "group", F.xxhash64(F.col("family").isNull(), F.coalesce("family", "home"))
        )
        with_block_counts = grouped.join(
            self._overfull(grouped, "group"), "group", "left"
        ).fillna(1, "pieces")
        salted = with_block_counts.withColumn(
            "piece", F.pmod(F.xxhash64("digest"), "pieces")
        )
        return materialize(salted.withColumn("block", F.xxhash64("group", "piece")))

    def _links(self, members: DataFrame, tiles: DataFrame) -> DataFrame:
        """Return a spanning forest of verified matches per tile. Full sets are joined only after the sketch filter."""
        similarity = self.similarity
        tile_blocks = materialize(
            tiles.withColumn(
                "block", F.explode(F.array_distinct(F.array("left", "right")))
            )
        )
        sketches = members.select(
            "block", "label", "digest", "n_shingles", "sketch"
        ).join(tile_blocks, "block")
        filtered = sketches.groupBy("left", "right").applyInArrow(
            lambda tile: _filter_tile(similarity, tile),
            "left bigint, right bigint, label bigint, digest binary, partners binary",
        )
        sets_by_tile = filtered.join(self.sets, "digest").groupBy("left", "right")
        return sets_by_tile.applyInArrow(
            lambda tile: _verify_tile(similarity, tile), "id bigint, root bigint"
        )


def _candidate_tiles(members: DataFrame) -> DataFrame:
    """Return block pairs, including self-pairs, that share a posting list and are not within one known cluster."""
    postings = materialize(
        members.withColumn("value", F.explode("lists"))
        .groupBy("value", "block", "family")
        .count()
    )
    # Every required tile has a block outside the list's largest cluster, so that cluster is never self-joined.
    largest_clusters = (
        postings.dropna()
        .groupBy("value")
        .agg(F.mode("family", deterministic=True).alias("family"))
    )
    other_postings = postings.join(largest_clusters, ["value", "family"], "anti")
    block_pairs = other_postings.join(
        postings.select("value", F.struct("block", "family").alias("other")), "value"
    )
    needs_comparison = F.coalesce(F.col("family") != F.col("other.family"), F.lit(True))
    has_pair = (F.col("block") != F.col("other.block")) | (F.col("count") > 1)
    tile_cols = F.least("block", "other.block").alias("left"), F.greatest(
        "block", "other.block"
    ).alias("right")
    return block_pairs.filter(needs_comparison & has_pair).select(*tile_cols).distinct()


def _filter_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return rows in pairs that pass the sketch filter, with a ``partners`` bitmap over those rows in digest order."""
    tile = tile.sort_by("digest")
    blocks = tile["block"].to_numpy()
    labels = tile["label"].to_numpy()
    is_self_pair = tile["left"][0] == tile["right"][0]
    pair_mask = np.less.outer(labels, labels) & (
        np.not_equal.outer(blocks, blocks) | is_self_pair
    )
    sketches = tile["sketch"].combine_chunks().flatten().to_numpy()
    candidate_mask = similarity.plausible(
        pair_mask, tile["n_shingles"].to_numpy(), sketches
    )
    candidate_mask = candidate_mask | candidate_mask.T
    row_indices = np.flatnonzero(candidate_mask.any(axis=1))
    bitmaps = pa.array(
        map(
            bytes, np.packbits(candidate_mask[np.ix_(row_indices, row_indices)], axis=1)
        ),
        pa.binary(),
    )
    return (
        tile.select(["left", "right", "label", "digest"])
        .take(row_indices)
        .append_column("partners", bitmaps)
    )


def _verify_tile(similarity: SimilarityConfig, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("digest")
    bitmaps, _ = from_binary_array(tile["partners"], np.uint8)
    candidate_mask = np.unpackbits(
        bitmaps.reshape(len(tile), -1), axis=1, count=len(tile)
    ).view(bool)
    shingles, offsets = from_binary_array(tile["shingles"], np.int64)
    labels = tile["label"].to_numpy()
    order = np.argsort(labels)
    adjacency = candidate_mask & similarity.linked(shingles, np.diff(offsets))
    labels, roots = (
        labels[order],
        labels[order][component_roots(adjacency[np.ix_(order, order)])],
    )
    return pa.table({"id": labels, "root": roots}).filter(labels != roots)
