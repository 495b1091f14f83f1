"""Tests for the recurrent language model using finite differences, a reference implementation and held-out text."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelab.llm import gated_network
from rarelab.llm.batches import lengths_to_offsets
from rarelab.llm.gated_network import END, GatedNetwork
from rarelab.llm.jobs import language_model_scores
from rarelab.llm.language_model import Training, score_documents, train_language_model
from rarelab.llm.vocabulary import count_words, encode_documents
from tests.checking import assert_same_rows
from tests.datasets import read_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    save_tables,
    split_words,
)

COUNTS = np.array([5.0, 40, 20, 9, 5, 3, 2, 1, 1])
NETWORK = GatedNetwork.for_counts(COUNTS, hidden=3, n_classes=4)
PARAM_VECTOR = np.random.default_rng(0).normal(size=len(NETWORK.initial(COUNTS, 0)))
TWO_SHARD_CONFIG = Training(shard_tokens=40_000)


def log_likelihood_by_hand(symbols):
    weights, state, total = NETWORK.unpack(PARAM_VECTOR), np.zeros(3), 0.0
    for previous, symbol in zip([END, *symbols], symbols):
        input_proj = np.split(
            weights.inward @ weights.embedding[previous] + weights.gate_bias[:, 0], 3
        )
        hidden_proj = np.split(weights.recurrent @ state, 3)
        update, reset = (
            1 / (1 + np.exp(-2 * (input_proj[gate] + hidden_proj[gate])))
            for gate in (0, 1)
        )
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = np.searchsorted(NETWORK.class_offsets, symbol, "right") - 1
        start, end = NETWORK.class_offsets[class_id : class_id + 2]
        class_scores, symbol_scores = (
            np.exp(layer @ [*state, 1])
            for layer in (weights.classes, weights.symbols[start:end])
        )
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * symbol_scores[symbol - start]
            / symbol_scores.sum()
        )
    return total


def reference_baseline_scores(texts, training_texts):
    """Return the token count, known-token count and smoothed unigram log10 probability of each text."""
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(text, lower=True), None]
    )
    total = counts.total() + 0.5 * (len(counts) + 1)
    freqs_per_text = (
        [counts[token] for token in [*split_words(text, lower=True), None]]
        for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((c + 0.5) / total) for c in freqs),
        )
        for freqs in freqs_per_text
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    inputs, targets = rng.integers(len(COUNTS), size=(2, 7, 4)).astype("u2")
    state = rng.normal(size=(3, 4))

    def loss(params):
        return NETWORK.gradient(params, inputs, targets, state)[0]

    numeric_grad = [
        (loss(PARAM_VECTOR + step) - loss(PARAM_VECTOR - step)) / 2e-6
        for step in 1e-6 * np.eye(len(PARAM_VECTOR))
    ]
    assert NETWORK.gradient(PARAM_VECTOR, inputs, targets, state)[1] == pytest.approx(
        numeric_grad, abs=1e-7
    )


@pytest.mark.parametrize("tokens_per_window", [1, 16, 10_000])
def test_hidden_state_persists_across_windows_and_resets_between_documents(
    monkeypatch, tokens_per_window
):
    monkeypatch.setattr(gated_network, "TOKENS_PER_WINDOW", tokens_per_window)
    rng = np.random.default_rng(2)
    texts = [[*rng.integers(1, len(COUNTS), size), END] for size in (30, 0, 200, 1, 30)]
    actual = NETWORK.log_likelihoods(
        PARAM_VECTOR,
        np.concatenate(texts).astype("u2"),
        lengths_to_offsets(list(map(len, texts))),
    )
    assert actual == pytest.approx(list(map(log_likelihood_by_hand, texts)))


def test_joins_exact_counts_for_words_outside_lexicon(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 200) for n in range(20)),
        generate_text("long", 30_000),
    ]
    docs = documents(spark, texts).withColumns({"symbols": F.lit(1), "row": F.lit(1)})
    scores = []
    for lexicon_words in (10, 1 << 18):
        vocabulary = count_words(
            docs.filter("doc_id % 2 = 0"), shortlist=0, lexicon_words=lexicon_words
        )
        encoded = encode_documents(docs.union(docs), vocabulary)
        scores.append(
            sorted(
                score_documents(
                    encoded, train_language_model(encoded.limit(0), vocabulary)
                ).collect()
            )
        )
        assert len(vocabulary.lexicon.words) <= lexicon_words
    assert_same_rows(
        [row[1:4] for row in scores[0]],
        reference_baseline_scores(texts * 2, texts[::2]),
    )
    assert_same_rows(*scores, tolerance=1e-6)


def test_model_learns_long_range_dependencies_regardless_of_partitioning(spark):
    # The last word of each clause is determined by its first word, three positions earlier.
    rng = np.random.default_rng(3)
    clauses = ["cats sit and purr", "dogs sit and bark"]
    docs = documents(spark, [" ".join(rng.choice(clauses, 50)) for _ in range(1200)])
    vocabulary = count_words(docs)
    encoded = encode_documents(docs, vocabulary)
    model, repartitioned_model = (
        train_language_model(df, vocabulary, TWO_SHARD_CONFIG)
        for df in (encoded, encoded.repartition(3))
    )
    assert (model.parameters == repartitioned_model.parameters).all()

    eval_docs = documents(
        spark,
        ["cats sit and purr dogs sit and bark", "cats sit and bark dogs sit and purr"],
    )
    correct, swapped = sorted(
        score_documents(encode_documents(eval_docs, vocabulary), model).collect()
    )
    assert (
        correct.base_score == pytest.approx(swapped.base_score)
        and correct.score > swapped.score + 2
    )


def test_job_counts_are_exact_and_model_beats_baseline_on_held_out_text(
    spark, usual_dir
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(usual_dir, "documents")}
    is_held_out = {key: zlib.crc32(str(key).encode()) % 5 == 1 for key in texts}
    baseline = dict(
        zip(
            texts,
            reference_baseline_scores(
                texts.values(), [texts[key] for key in texts if not is_held_out[key]]
            ),
        )
    )
    n_train = sum(baseline[key][0] for key in texts if not is_held_out[key])
    rows = language_model_scores(spark, usual_dir).collect()
    assert_same_rows(
        [row[:6] for row in rows],
        [(k, is_held_out[k], *baseline[k][:2], n_train, baseline[k][2]) for k in texts],
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.98


@pytest.mark.parametrize("texts", [[], [None]])
def test_scores_corpus_without_words(spark, tmp_path, texts):
    docs = documents(spark, texts).withColumn("doc_id", F.lit(None).cast("bigint"))
    rows = language_model_scores(spark, save_tables(tmp_path, documents=docs)).collect()
    assert [(row.n_tokens, row.n_known, row.score < 0) for row in rows] == [
        (1, 1, True)
    ] * len(texts)
