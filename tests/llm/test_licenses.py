"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rarelab.llm.jobs import license_report
from rarelab.llm.license_templates import Template, standard_templates
from rarelab.llm.licenses import scan_licenses
from rarelab.llm.patience import align
from tests.datasets import read_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def get_license_matches(spark, texts, *templates):
    rows = (
        scan_licenses(documents(spark, texts), templates or None)
        .orderBy("doc_id")
        .collect()
    )
    return [
        [
            (m.license, round(m.coverage, 2), row.text[m.start : m.end])
            for m in row.licenses
        ]
        for row in rows
    ]


@given(st.text("abcde", max_size=30), st.text("abcde", max_size=30))
def test_alignment_pairs_equal_words_in_order_with_no_matches_left_in_gaps(
    text, template
):
    matches = align(text, template)
    assert all(
        text[text_pos] == template[template_pos] for text_pos, template_pos in matches
    )
    for (a, b), (c, d) in pairwise([(-1, -1), *matches, (len(text), len(template))]):
        assert a < c and b < d and not set(text[a + 1 : c]) & set(template[b + 1 : d])
    assert len(align(text, text)) == len(text)


@given(st.permutations(range(8)))
def test_alignment_of_unique_words_is_longest_common_subsequence(text):
    lcs_length = max(
        n
        for n in range(9)
        for subseq in combinations(text, n)
        if list(subseq) == sorted(subseq)
    )
    assert len(align(text, list(range(8)))) == lcs_length


def test_alignment_anchors_on_words_unique_within_gap():
    assert align("x t y A x t y B".split(), "t A t B".split()) == [
        (1, 0),
        (3, 1),
        (5, 2),
        (7, 3),
    ]


def test_each_template_matches_only_its_own_license(spark):
    templates = standard_templates()
    texts = [
        f"{generate_text(n, 40)}\n{template.text}\n{generate_text(-n, 40)}"
        for n, template in enumerate(templates)
    ]
    actual = [
        [match[:2] for match in matches]
        for matches in get_license_matches(spark, texts)
    ]
    assert actual == [[(template.license, 1.0)] for template in templates]


def test_formatting_is_ignored_and_spans_use_code_point_offsets(spark):
    notice = "LICENSED under the\n * “Apache License”, version 2.0"
    assert get_license_matches(spark, [f"é😀 /* {notice} */"]) == [
        [("Apache-2.0", 1.0, notice)]
    ]


def test_coverage_is_fraction_of_template_words_matched(spark):
    words = [f"w{n}" for n in range(20)]
    edited = " ".join([*words[:5], "new", "words", *words[5:10], *words[14:]])
    texts = [
        edited,
        " ".join(words[:14]),
        " ".join(reversed(words)),
        f" {generate_text(0, 9)} ".join(words),
    ]
    assert get_license_matches(spark, texts, Template("Own", " ".join(words))) == [
        [("Own", 0.8, edited)],
        [],
        [],
        [],
    ]


def test_finds_all_notices_in_very_long_text(spark):
    text = f"All rights reserved. All rights reserved. {generate_text(0, 300_000)} Released under the MIT License."
    assert [name for name, _, _ in get_license_matches(spark, [text])[0]] == [
        "MIT",
        *["LicenseRef-All-Rights-Reserved"] * 2,
    ]


def test_near_misses_and_edge_cases_match_no_license(spark):
    # These notices are synthetic test data.
    texts = [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumn("license", F.lit(7))
    assert {
        row[2:] == ([], None, 0.0)
        for row in scan_licenses(docs.drop("license")).collect()
    } == {True}
    assert [row.license for row in scan_licenses(docs.union(docs)).collect()] == [
        None
    ] * 2 * len(texts)
    assert scan_licenses(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="required words"):
        scan_licenses(docs, [Template("Own", "some words", "others")])


def test_job_reports_exactly_the_licenses_in_corpus(spark, usual_dir):
    markers = {
        "MIT License": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    markers["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    rows = read_rows(usual_dir, "documents")
    expected = {
        row["doc_id"]: {
            name for marker, name in markers.items() if marker in row["text"]
        }
        for row in rows
    }
    actual = {
        row.doc_id: {match.license for match in row.licenses}
        for row in license_report(spark, usual_dir).collect()
    }
    assert actual == expected and any(actual.values())
