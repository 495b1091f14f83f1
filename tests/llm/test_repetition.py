"""Tests for the repetition quality rules against a brute-force comparison of all position pairs."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarelab.llm.jobs import repetition_report
from rarelab.llm.repetition import (
    RepetitionRules,
    evaluate_repetition,
    longest_repeats,
    suffix_array,
)
from rarelab.llm.sql import BASE_REPETITION_SQL
from tests.checking import assert_same_rows, physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_on_documents,
    save_tables,
    split_words,
)


def reference_repeat_lengths(symbols):
    def common_prefix_length(a, b):
        pairs = list(zip(symbols[a:], symbols[b:]))
        return next((n for n, (x, y) in enumerate(pairs) if x != y), len(pairs))

    positions = range(len(symbols))
    return [
        max((common_prefix_length(a, b) for b in positions if b != a), default=0)
        for a in positions
    ]


@given(st.lists(st.integers(0, 2), max_size=60))
@settings(deadline=None, max_examples=300)
def test_suffix_array_and_longest_repeats_match_reference(symbols):
    terminated = [*symbols, -1]
    assert suffix_array(np.array(terminated)).tolist() == sorted(
        range(len(terminated)), key=lambda pos: terminated[pos:]
    )
    assert longest_repeats(
        np.array(symbols, np.int64)
    ).tolist() == reference_repeat_lengths(symbols)


def test_spans_are_union_of_long_repeats_per_document(spark):
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.choice(["a", "b", "A"], size)) for size in range(70)
    ] * 2 + EDGE_CASE_TEXTS
    for row in evaluate_repetition(
        documents(spark, texts), RepetitionRules(min_passage=5)
    ).collect():
        repeats = reference_repeat_lengths(split_words(row.text))
        covered = sorted(
            {
                pos + offset
                for pos, length in enumerate(repeats)
                if length >= 5
                for offset in range(length)
            }
        )
        assert [
            pos for start, end in row.repeat_spans for pos in range(start, end)
        ] == covered
        assert (row.covered_words, row.longest_repeat) == (
            len(covered),
            max(repeats, default=0),
        )


def test_each_rule_rejects_documents_independently(spark):
    expected_by_text = {
        generate_text(0, 50): (False, True),
        generate_text(0, 49): (True, False),
        " ".join(f"to and fro {n}" for n in range(30)): (True, False),
        f"{generate_text(1, 22)} {generate_text(2, 56)} {generate_text(1, 22)}": (
            False,
            False,
        ),
        f"{generate_text(1, 20)} {generate_text(2, 60)} {generate_text(1, 20)}": (
            False,
            True,
        ),
        f"{generate_text(3, 201)} {generate_text(4, 3000)} {generate_text(3, 201)}": (
            False,
            False,
        ),
    }
    rows = evaluate_repetition(documents(spark, expected_by_text)).collect()
    assert {row.text: (row.base_failed, row.kept) for row in rows} == expected_by_text


def test_very_long_texts_are_evaluated_without_truncation(spark):
    texts = [
        "again " * 400_000,
        f"{generate_text(0, 300)} {generate_text(1, 300_000)} {generate_text(0, 300)}",
    ]
    rows = (
        evaluate_repetition(documents(spark, texts))
        .orderBy("doc_id")
        .drop("text")
        .collect()
    )
    assert [(row.longest_repeat, row.covered_words) for row in rows] == [
        (399_999, 400_000),
        (300, 600),
    ]


def test_base_metrics_match_reference_sql(spark, tiny_dir, tmp_path):
    for data_dir in (
        tiny_dir,
        save_tables(tmp_path, documents=documents(spark, EDGE_CASE_TEXTS)),
    ):
        actual = [row[:7] for row in repetition_report(spark, data_dir).collect()]
        assert_same_rows(actual, run_on_documents(data_dir, BASE_REPETITION_SQL))


def test_conflicting_columns_are_replaced_and_filter_evaluates_udf_once(spark):
    docs = documents(spark, [generate_text(0, 60)]).withColumns(
        {"KEPT": F.lit("?"), "n_words": F.lit("?"), "a.b": F.lit(1)}
    )
    filtered = evaluate_repetition(docs.union(docs).repartition(1)).filter("kept")
    assert physical_plan(filtered).count("ArrowEvalPython") == 1
    assert [(row.n_words, row["a.b"]) for row in filtered.collect()] == [(60, 1)] * 2
    assert evaluate_repetition(docs.limit(0)).collect() == []
