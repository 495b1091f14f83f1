"""Tests for source mixing against a reference water-filling allocation computed by bisection."""

import random
from collections import Counter, defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from rarelab.llm.jobs import source_mix
from rarelab.llm.mixing import (
    cyclic_weights,
    document_sizes,
    apply_mix_plan,
    plan_mix,
    with_copies,
)
from rarelab.llm.sql import SOURCE_SIZES_SQL
from rarelab.runtime import session_settings
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    run_on_documents,
    split_words,
)

SIZE_SCHEMA = "doc_id bigint, source string, size bigint"


def reference_targets(sizes, weights, max_epochs=3):
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(200):
        level = (low + high) / 2
        targets = {
            name: min(level * weights[name], max_epochs * size)
            for name, size in sizes.items()
        }
        low, high = (
            (level, high)
            if sum(targets.values()) < sum(sizes.values())
            else (low, level)
        )
    return targets


def assert_meets_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    names = sorted(by_source, key=lambda name: (name is None, name))
    sizes = {name: sum(row.size for row in by_source[name]) for name in names}
    targets = reference_targets(sizes, dict(zip(names, cycle([5, 2, 1]))))
    for name, group in by_source.items():
        assert {row.source_size for row in group} == {sizes[name]} and group[
            0
        ].target == pytest.approx(targets[name])
        assert (
            abs(sum(row.size * row.copies for row in group) - targets[name])
            <= max(row.size for row in group) / 2 + 1e-6
        )
        assert max(row.copies for row in group) <= min(
            3, min(row.copies for row in group) + 1
        )


def test_epoch_caps_cascade_and_sampling_is_independent_of_partitioning(
    spark, no_broadcast
):
    rng = random.Random(0)
    counts = {
        "hot": 3000,
        "": 4,
        "Z": 150,
        "a": 300,
        "é": 60,
        "\uffff": 900,
        "😀": 500,
        None: 200,
    }
    sources = [name for name, n in counts.items() for _ in range(n)]
    rows = [
        *((key, name, rng.randrange(100)) for key, name in enumerate(sources)),
        (-1, "wordless", 0),
    ]
    sizes = create_local_df(spark, rows, SIZE_SCHEMA)
    weights = cyclic_weights(sizes, [5, 2, 1])
    mixed = with_copies(sizes, plan_mix(sizes, weights)).collect()
    assert_meets_targets(mixed)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            with_copies(sizes, plan_mix(sizes.repartition(5), weights)).collect(), mixed
        )
    assert set(with_copies(sizes, plan_mix(sizes, weights, seed=1)).collect()) != set(
        mixed
    )


def test_skewed_source_is_split_across_partitions_using_plan_counts(
    spark, no_broadcast
):
    sizes = spark.range(6000).selectExpr(
        "id AS doc_id", "IF(id % 10 > 0, 'hot', 'cold') AS source", "7L AS size"
    )
    plan = plan_mix(sizes, cyclic_weights(sizes, [1]))
    assert dict(plan.select("source", "n_documents").collect()) == {
        "hot": 5400,
        "cold": 600,
    }
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_counts = (
            with_copies(sizes, plan)
            .groupBy(F.spark_partition_id())
            .agg(F.count("target").alias("n"))
            .collect()
        )
    assert (
        sum(row.n for row in partition_counts) == 6000
        and max(row.n for row in partition_counts) < 2500
    )


def test_unweighted_sources_get_zero_copies_and_capped_sources_leave_budget_unused(
    spark,
):
    sizes = create_local_df(
        spark, [(n, "ab"[n % 2], 10) for n in range(20)], SIZE_SCHEMA
    )
    weights = create_local_df(
        spark, [("a", 1.0), ("absent", 9.0)], "source string, weight double"
    )
    totals = (
        with_copies(sizes, plan_mix(sizes, weights, max_epochs=1.5))
        .groupBy("source", "target")
        .sum("copies")
    )
    assert sorted(totals.collect()) == [("a", 150.0, 15), ("b", 0.0, 0)]


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, generate_text(0, 300_000)], []], ids=["odd", "empty"]
)
def test_mix_replicates_rows_unchanged(spark, texts):
    rows = [
        (key or None, text, [None, "a", "b"][key % 3], "mine")
        for key, text in enumerate(texts)
    ] * 2
    docs = create_local_df(
        spark, rows, "doc_id bigint, text string, source string, copies string"
    )
    sizes = document_sizes(docs)
    assert_same_rows(
        sizes.collect(),
        [(key, source, len(split_words(text))) for key, text, source, _ in rows],
    )
    plan = plan_mix(sizes, cyclic_weights(sizes, [1]))
    copies = dict(with_copies(docs, plan).select("doc_id", "copies").collect())
    assert Counter(map(tuple, apply_mix_plan(docs, plan).collect())) == +Counter(
        {row: 2 * copies[row[0]] for row in rows}
    )


def test_job_meets_targets_without_python_udfs(spark, usual_dir):
    mix = source_mix(spark, usual_dir)
    assert "Python" not in physical_plan(mix) and "Arrow" not in physical_plan(mix)
    assert_meets_targets(mix.collect())
    assert_same_rows(
        [row[:3] for row in mix.collect()],
        run_on_documents(usual_dir, SOURCE_SIZES_SQL),
    )
    assert mix.filter(F.col("taken") != F.col("size") * F.col("copies")).isEmpty()
