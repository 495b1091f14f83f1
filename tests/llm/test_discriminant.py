"""Test the quality classifier against the closed-form posterior and on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelab.llm.discriminant import (
    document_statistics,
    fit_quality_model,
    with_quality_scores,
)
from rarelab.llm.jobs import held_out, quality_scores
from rarelab.llm.text_statistics import STATISTICS, statistics_matrix
from rarelab.sources.tables import create_local_df, read_table
from tests.checking import assert_same_rows, pairwise_auc
from tests.datasets import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    save_tables,
    to_string_array,
)

EXAMPLE_SCHEMA = "statistics array<double>, quality int"


def test_statistics_are_finite_and_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 300_000), "A a a 12 #!\nA a a 12 #!"]
    batch_stats = statistics_matrix(to_string_array(texts))
    assert np.isfinite(batch_stats).all()
    assert batch_stats == pytest.approx(
        np.vstack([statistics_matrix(to_string_array([text])) for text in texts])
    )
    ratios = dict(zip(STATISTICS, np.sin(batch_stats[-1]) ** 2))
    expected = {
        "capitals": 1 / 7,
        "digits": 2 / 7,
        "symbols": 1 / 7,
        "repeated_lines": 1 / 2,
        "repeated_pairs": 4 / 9,
    }
    assert {name: ratios[name] for name in expected} == pytest.approx(expected)


def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark):
    rng = np.random.default_rng(0)
    y = (rng.random(400) < 0.7).astype(int)
    x = (
        rng.normal(size=(400, len(STATISTICS))).cumsum(axis=1) * (2 - y[:, None] / 2)
        + y[:, None]
    )
    rows = [
        *zip(x.tolist(), y.tolist()),
        (x[0].tolist(), None),
        (x[0].tolist(), 9),
        (None, 1),
    ]
    model = fit_quality_model(
        create_local_df(spark, rows, EXAMPLE_SCHEMA).coalesce(3),
        pooling=0.2,
        shrinkage=0.1,
    )

    covariances = [np.cov(x[y == label].T, bias=True) for label in (0, 1)]
    pooled = np.average(covariances, axis=0, weights=np.bincount(y))
    densities = []
    for label, cov in enumerate(covariances):
        shrunk = 0.9 * (0.8 * cov + 0.2 * pooled) + 0.1 * np.diag(x.var(axis=0))
        centred = x - x[y == label].mean(0)
        distances = np.einsum("ni,ij,nj->n", centred, np.linalg.inv(shrunk), centred)
        densities.append(
            ((y == label).sum() + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(shrunk) ** 0.5
        )
    assert model.probabilities(x) == pytest.approx(densities[1] / sum(densities))


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 1 / 2), ([1, 1], 3 / 4), ([0, 1], 1 / 2)]
)
def test_falls_back_to_prior_with_too_few_labels_or_identical_texts(
    spark, labels, expected
):
    examples = document_statistics(documents(spark, ["same"] * len(labels)))
    model = fit_quality_model(
        examples.withColumn("quality", F.lit([*labels, 0])[F.col("doc_id").cast("int")])
    )
    scored = with_quality_scores(
        documents(spark, ["same", "same"]).withColumn("score", F.lit("?")), model
    )
    assert [row.score for row in scored.collect()] == pytest.approx([expected] * 2)
    assert all(
        0 <= row.score <= 1
        for row in with_quality_scores(
            documents(spark, EDGE_CASE_TEXTS), model
        ).collect()
    )
    assert with_quality_scores(documents(spark, []), model).collect() == []


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, usual_dir, tmp_path
):
    rows = quality_scores(spark, usual_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    labels = {row["doc_id"]: row["quality"] for row in read_rows(usual_dir, "labels")}
    holdout = [
        (row.score, row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    scores, y_pred, y_true = map(np.array, zip(*holdout))
    assert pairwise_auc(scores, y_true) > 0.98 and (y_pred == y_true).mean() > 0.96

    flipped = F.when(held_out(0), 1 - F.col("quality")).otherwise(F.col("quality"))
    tables = {
        name: read_table(spark, usual_dir, name) for name in ("documents", "labels")
    }
    flipped_dir = save_tables(
        tmp_path, **tables | {"labels": tables["labels"].withColumn("quality", flipped)}
    )
    assert_same_rows(quality_scores(spark, flipped_dir).collect(), rows)
