"""Test MinHash fingerprints against a naive per-bin implementation and exact Jaccard similarities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelab.cli import build_parser, get_module_jobs, main
from rarelab.llm import jobs
from rarelab.llm.fingerprints import Fingerprinter
from rarelab.llm.words import Words
from rarelab.sources.tables import create_local_df
from tests.datasets import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    get_shingles,
    to_string_array,
    split_words,
)


def compute_similarities(spark, pairs, fingerprinter=Fingerprinter()):
    pairs_df = create_local_df(spark, pairs, "a string, b string").coalesce(1)
    fingerprints = pairs_df.select(
        *(fingerprinter.fingerprint(F.col(name)).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in fingerprints.select(
            fingerprinter.likeness(F.col("a"), F.col("b"))
        ).collect()
    ]


def test_hashes_uniquely_identify_words_and_shingles():
    suffix_cases = [
        f"{'w' * size}{suffix}" for size in range(40) for suffix in ("", "a", "\0")
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(suffix_cases),
        "12345678abcdefghABCDEFGH 12345678ABCDEFGHabcdefgh",
        "a b a b a b c",
        "b a",
    ]
    words = [word for text in texts for word in split_words(text)]
    hashes = Words(to_string_array(texts)).hashes().tolist()
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )
    shingles, offsets = Words(to_string_array(texts), lower=True).shingles(3)
    assert [
        len(set(doc_shingles)) for doc_shingles in np.split(shingles, offsets[1:-1])
    ] == [len(get_shingles(t, 3)) for t in texts]
    assert len(set(shingles)) == len(
        set().union(*(get_shingles(text, 3) for text in texts))
    )


def test_densification_uses_first_non_empty_bin_in_probe_order():
    fingerprinter = Fingerprinter(bins=32)
    texts = [generate_text(size, size) for size in (1, 6, 20, 500)]
    for text, actual in zip(
        texts, fingerprinter.minima(to_string_array(texts)).tolist()
    ):
        hashes = sorted(
            Words(to_string_array([text])).shingles(5)[0].tolist(), reverse=True
        )
        bin_minima = {value >> 59: value for value in hashes}
        probe_orders = (
            [bin_index, *fingerprinter._donors[:, bin_index]] for bin_index in range(32)
        )
        assert actual == [
            next(bin_minima[probe] for probe in order if probe in bin_minima)
            for order in probe_orders
        ]


@pytest.mark.parametrize("bits", [1, 4, 8])
def test_jaccard_estimate_is_unbiased_for_short_and_long_texts(spark, bits):
    pairs = [
        (text := generate_text(n, size), apply_random_edits(text, n, size // 15))
        for size in (30, 900)
        for n in range(100)
    ]
    exact = [
        len(a & b) / len(a | b)
        for a, b in ((get_shingles(a, 5), get_shingles(b, 5)) for a, b in pairs)
    ]
    errors = (
        np.array(compute_similarities(spark, pairs, Fingerprinter(bits=bits))) - exact
    ).reshape(2, -1)
    assert np.abs(errors.mean(axis=1)).max() < 0.02 and np.abs(errors).max() < 0.2


def test_similarity_of_identical_blank_unrelated_and_very_long_texts(spark):
    prefix = generate_text(0, 150_000)
    assert set(
        compute_similarities(
            spark,
            [
                *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
                (None, " "),
                ("One  two", "one TWO"),
            ],
        )
    ) == {1.0}
    pairs = [
        (None, "x"),
        (generate_text(1, 99), generate_text(2, 99)),
        (prefix, f"{prefix} {generate_text(3, 150_000)}"),
    ]
    assert compute_similarities(spark, pairs) == pytest.approx([0, 0, 0.5], abs=0.1)
    assert compute_similarities(spark, []) == []


def test_similarity_is_null_for_null_fingerprint(spark):
    fingerprinter = Fingerprinter()
    fingerprints = documents(spark, ["x"]).select(
        fingerprinter.fingerprint(F.col("text")).alias("print")
    )
    similarity = fingerprinter.likeness(F.col("print"), F.lit(None).cast("binary"))
    assert fingerprints.select(F.length("print"), similarity).collect() == [(128, None)]


def test_cli_saves_identical_fingerprints_for_duplicate_texts(spark, usual_dir, output):
    argv = [
        "document_fingerprints",
        "--data-dir",
        usual_dir,
        "--bins",
        "64",
        "--save",
        output,
        "--show",
        "0",
    ]
    main(argv, build_parser(get_module_jobs(jobs)))
    fingerprints = dict(spark.read.parquet(output).collect())
    rows = read_rows(usual_dir, "documents")
    assert (
        len({(row["text"], fingerprints[row["doc_id"]]) for row in rows})
        == len({row["text"] for row in rows})
        < len(rows)
    )
    assert set(map(len, fingerprints.values())) == {32}
