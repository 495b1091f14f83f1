"""End-to-end tests for the corpus pipeline, checking that each stage's output feeds the next."""

from collections import Counter
from itertools import cycle

import pytest

import corpus_pipeline
from rarelab.sources.folders import materialize
from rarelab.sources.tables import create_local_df
from tests.checking import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    generate_text,
    save_tables,
)

# The last three column names deliberately collide with columns produced by the stages' operators.
DOCUMENT_SCHEMA = "doc_id bigint, text string, source string, kept string, score string, copies string"
# All of these texts, including the spam, are synthetic test data.
CLEAN_DOCS = {key: generate_text(key, 60 + 7 * key) for key in range(120)} | {
    120: generate_text("long", 3000)
}
SPAM_DOCS = {
    key: "$$$ ".join(generate_text(key, key - 100).split()) for key in range(200, 240)
}
DUPLICATE_DOCS = {300: CLEAN_DOCS[50], 301: apply_random_edits(CLEAN_DOCS[60], 0, 2)}
DEGENERATE_DOCS = {400: "buy now " * 100} | dict(enumerate(EDGE_CASE_TEXTS, 401))


def write_corpus(spark, path, texts, labels):
    rows = [
        (*doc, source, "x", "y", "z")
        for doc, source in zip(texts.items(), cycle(["a", *"bbbb", None]))
    ]
    labels_df = create_local_df(spark, labels, "doc_id bigint, quality int")
    return save_tables(
        path, documents=create_local_df(spark, rows, DOCUMENT_SCHEMA), labels=labels_df
    )


def test_pipeline_filters_deduplicates_mixes_and_packs(spark, tmp_path):
    labels = [
        *((key, int(key in CLEAN_DOCS)) for key in [*CLEAN_DOCS, *SPAM_DOCS][::2]),
        (1, None),
        (None, 0),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        CLEAN_DOCS | SPAM_DOCS | DUPLICATE_DOCS | DEGENERATE_DOCS,
        labels,
    )
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw, rule_filtered, classified, deduped, mixed, packed = (
        df.collect() for df in stage_dfs
    )

    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1]) and set(
        mixed
    ) <= set(deduped) <= set(raw)
    assert sorted(row.doc_id for row in rule_filtered) == [
        *CLEAN_DOCS,
        *SPAM_DOCS,
        *DUPLICATE_DOCS,
    ]
    assert sorted(row.doc_id for row in classified) == [*CLEAN_DOCS, *DUPLICATE_DOCS]
    assert sorted(row.doc_id for row in deduped) == [*CLEAN_DOCS]
    word_counts = [
        sum(len(row.text.split()) for row in rows if row.source == "a")
        for rows in (deduped, mixed)
    ]
    assert word_counts[1] == 3 * word_counts[0]
    assert Counter(row.doc_id for row in packed if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )
    assert_same_rows(corpus_pipeline.run(spark, data_dir).collect(), packed)


@pytest.mark.parametrize(
    ("texts", "n_packed"), [({}, 0), ({None: CLEAN_DOCS[0], 1: None}, 1)]
)
def test_pipeline_handles_empty_or_tiny_corpus_without_labels(
    spark, tmp_path, texts, n_packed
):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [])).count()
        == n_packed
    )
