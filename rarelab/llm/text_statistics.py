"""Language-agnostic text quality features, transformed to be approximately normally distributed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from rarelab.llm.batches import Columns, compute_text_metrics, segment_sums
from rarelab.llm.words import (
    GOLDEN_GAMMA,
    SYMBOLS,
    Words,
    is_any_of,
    in_range,
    is_code_point_start,
)

STATISTICS = (
    "length",
    "word_length",
    "word_length_spread",
    "short_words",
    "wordless_tokens",
    "capitals",
    "digits",
    "symbols",
    "shouts",
    "punctuation",
    "sentence_ends",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_lines",
)
SHORT_WORD_BYTES = 3


def text_statistics(text: Column) -> Column:
    """Compute the ``STATISTICS`` of each full text as an array of finite values. Null is treated as empty text."""
    return compute_text_metrics(text, _measure, "statistics array<double>")[
        "statistics"
    ]


def statistics_matrix(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text, applying a log to sizes and an arcsine square root to ratios."""
    words = Words(texts)
    data = words.data
    offsets = words.offsets
    lengths = words.ends - words.starts
    n_words = words.counts
    n_chars = words.count_bytes(words.in_word & is_code_point_start(data))
    mean_length = segment_sums(lengths, offsets) / np.maximum(n_words, 1)
    variance = (
        segment_sums(lengths**2, offsets) / np.maximum(n_words, 1) - mean_length**2
    )
    is_upper = in_range(data, "A", "Z")
    is_digit = in_range(data, "0", "9")
    is_letter = is_upper | in_range(data, "a", "z") | (data >= 0x80)
    hashes = words.hashes()
    distinct_words, max_word_count = _distinct_and_max_counts(
        hashes, words.owners, len(texts)
    )
    is_bigram = words.owners[1:] == words.owners[:-1]
    bigrams = (hashes[:-1] * GOLDEN_GAMMA + hashes[1:])[is_bigram]
    n_bigrams, (distinct_bigrams, _) = np.maximum(
        n_words - 1, 0
    ), _distinct_and_max_counts(bigrams, words.owners[1:][is_bigram], len(texts))
    n_lines, n_dup_lines = words.line_counts()
    features = {
        "length": np.log1p(n_words),
        "word_length": np.log1p(mean_length),
        "word_length_spread": np.log1p(np.sqrt(np.maximum(variance, 0))),
        "short_words": _arcsine_sqrt_ratio(
            segment_sums(lengths <= SHORT_WORD_BYTES, offsets), n_words
        ),
        "wordless_tokens": _arcsine_sqrt_ratio(
            segment_sums(
                ~is_letter[words.starts] & ~is_letter[words.ends - 1], offsets
            ),
            n_words,
        ),
        "capitals": _arcsine_sqrt_ratio(words.count_bytes(is_upper), n_chars),
        "digits": _arcsine_sqrt_ratio(words.count_bytes(is_digit), n_chars),
        "symbols": _arcsine_sqrt_ratio(
            words.count_bytes(is_any_of(data, SYMBOLS)), n_chars
        ),
        "shouts": _arcsine_sqrt_ratio(words.count_bytes(data == ord("!")), n_chars),
        "punctuation": _arcsine_sqrt_ratio(
            words.count_bytes(words.in_word & ~is_letter & ~is_digit), n_chars
        ),
        "sentence_ends": _arcsine_sqrt_ratio(
            segment_sums(is_any_of(data[words.ends - 1], b".?"), offsets), n_words
        ),
        "commonest_word": _arcsine_sqrt_ratio(
            np.maximum(max_word_count - 1, 0), n_words
        ),
        "repeated_words": _arcsine_sqrt_ratio(n_words - distinct_words, n_words),
        "repeated_pairs": _arcsine_sqrt_ratio(n_bigrams - distinct_bigrams, n_bigrams),
        "repeated_lines": _arcsine_sqrt_ratio(n_dup_lines, n_lines),
    }
    return np.column_stack([features[name] for name in STATISTICS])


def _arcsine_sqrt_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Apply the arcsine square root transform to a proportion, so its variance does not depend on its mean."""
    return np.arcsin(np.sqrt(count / np.maximum(total, 1)))


def _distinct_and_max_counts(
    hashes: np.ndarray, text_indices: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct hashes and the count of the most frequent hash for each text."""
    keys, counts = np.unique(
        text_indices.view(np.uint64) << 40 | hashes >> 24, return_counts=True
    )
    key_text_indices = (keys >> 40).view(np.int64)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, key_text_indices, counts)
    return np.bincount(key_text_indices, minlength=n_texts), max_counts


def _measure(texts: pa.Array) -> Columns:
    offsets = np.arange(len(texts) + 1) * len(STATISTICS)
    return {
        "statistics": pa.ListArray.from_arrays(
            offsets, statistics_matrix(texts).ravel()
        )
    }
