"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarelab.llm import near_duplicates
from rarelab.llm.components import connected_components
from rarelab.llm.jobs import near_duplicate_report
from rarelab.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from rarelab.llm.sketches import SimilarityConfig
from rarelab.llm.sql import NEAR_DUPLICATE_CLUSTERS_SQL
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    run_on_documents,
    get_shingles,
)


def reference_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {node: min(members) for node, members in components.items()}


def reference_clusters(texts, similarity):
    sets = [get_shingles(text, similarity.shingle_words) for text in texts]
    pairs = combinations([index for index, shingles in enumerate(sets) if shingles], 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= similarity.percent * len(sets[a] | sets[b])
    ]
    return [
        (key, len(sets[key]), root, key == root)
        for key, root in reference_component_roots(range(len(texts)), edges).items()
    ]


@pytest.mark.parametrize("links_per_task", [1, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, leaf) for leaf in range(300, 400)), (5, 5)]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    roots = reference_component_roots({node for edge in edges for node in edge}, edges)
    edges_df = create_local_df(spark, edges, "a bigint, b bigint").repartition(8)
    actual = connected_components(edges_df, links_per_task).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@given(st.lists(st.sets(st.integers(-15, 15), min_size=1), min_size=2, max_size=6))
@settings(deadline=None, max_examples=300)
def test_candidate_filter_uses_union_sketch_overlap_and_verification_is_exact(sets):
    similarity = SimilarityConfig(percent=70, sketch_size=12, miss_chance=0.05)
    sizes = np.array(list(map(len, sets)))
    sketches = np.concatenate([sorted(values)[:12] for values in sets])
    is_candidate = similarity.plausible(~np.eye(len(sets), dtype=bool), sizes, sketches)
    is_match = similarity.linked(np.concatenate(list(map(sorted, sets))), sizes)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        smaller, larger = sorted([len(a), len(b)])
        overlap = len(a & b & set(sorted(a | b)[:12]))
        meets_threshold = (
            overlap >= similarity.min_agreement or 100 * overlap >= 70 * larger
        )
        assert is_candidate[i, j] == (100 * smaller >= 70 * larger and meets_threshold)
        assert is_match[i, j] == (100 * len(a & b) >= 70 * len(a | b))


@pytest.mark.parametrize(
    ("similarity", "block_documents"),
    [(SimilarityConfig(3, 85), 8), (SimilarityConfig(), 256)],
)
def test_clusters_match_reference_for_borderline_groups_chains_and_shared_passages(
    spark, no_broadcast, similarity, block_documents
):
    base = generate_text("base", 150)
    passage = generate_text("passage", 80)
    chain_text = generate_text("drift", 400)
    long_text = generate_text("long", 60_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(base, n, 1 + n % 5) for n in range(150)),
        *[generate_text("copy", 100)] * 60,
        *(f"{passage} {generate_text(n, n)}" for n in range(60)),
        *(
            " ".join(chain_text.split()[start : start + 200])
            for start in range(0, 200, 14)
        ),
        *(" ".join(base.split()[:length]) for length in range(1, 30)),
        long_text,
        apply_random_edits(long_text, 0, 500),
        apply_random_edits(long_text, 1, 5000),
    ]
    random.Random(0).shuffle(texts)
    clusters = cluster_near_duplicates(
        documents(spark, texts), similarity, block_documents=block_documents
    )
    assert_same_rows(clusters.collect(), reference_clusters(texts, similarity))


def test_tile_count_scales_linearly_with_cluster_size(spark, monkeypatch):
    tile_counts = []
    original_links = near_duplicates._TileSearch._links

    def links_spy(search, members, tiles):
        tile_counts.append(tiles.count())
        return original_links(search, members, tiles)

    monkeypatch.setattr(near_duplicates._TileSearch, "_links", links_spy)
    docs = documents(
        spark,
        [apply_random_edits(generate_text("base", 300), n, 2) for n in range(1600)],
    )
    assert cluster_near_duplicates(docs, block_documents=16).filter("kept").count() == 1
    # Comparing all pairs of these 100 blocks would take 5,050 tiles.
    assert sum(tile_counts) < 3 * 100


def test_deduplication_handles_null_and_duplicate_keys_extra_columns_and_empty_input(
    spark,
):
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (1, text),
        (1, text),
        (2, apply_random_edits(text, 0, 1)),
        (None, text),
        (None, text),
        (3, None),
        (4, None),
        (5, other_text),
    ]
    docs = create_local_df(spark, rows, "doc_id bigint, text string").withColumns(
        {"id": F.lit(0), "kept": F.lit(False)}
    )
    assert_same_rows(
        drop_near_duplicates(docs).collect(),
        [(*row, 0, False) for row in rows[1:] if row[0] != 2],
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_job_matches_reference_sql(spark, usual_dir):
    expected = run_on_documents(usual_dir, NEAR_DUPLICATE_CLUSTERS_SQL)
    assert_same_rows(near_duplicate_report(spark, usual_dir).collect(), expected)
