"""Quality rules that reject short or highly repetitive texts.

Exact repeats of any length and at any distance are detected with a suffix array over each text's words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.llm.batches import Columns, segment_sums, with_text_metrics
from rarelab.llm.words import SYMBOLS, Words, is_any_of, is_code_point_start

_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "covered_words bigint, longest_repeat bigint, repeat_spans array<struct<start: bigint, end: bigint>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds for :func:`evaluate_repetition`. All lengths are in words.

    The base rules require at least ``min_words`` words, with at most ``max_window_percent`` percent of them
    in a repeated n-gram of length ``window``. The passage rules apply to repeats of at least ``min_passage``
    words: together they may cover at most ``max_covered_fraction`` of the text, and none may exceed
    ``max_longest_repeat``.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_passage: int = 10
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 200


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), *, text: str = "text"
) -> DataFrame:
    """Add repetition metrics and a ``kept`` flag to each document, without a shuffle.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words in repeated n-grams),
    ``longest_repeat``, and the union of the repeated passages as ``repeat_spans`` (half-open word
    ranges), ``covered_words`` and ``covered_fraction``. First occurrences count, and occurrences may
    overlap. ``base_failed`` is true if a base rule is violated.

    A null or blank text has no words, so all its metrics are 0 and it fails the length check. Rows are
    evaluated independently: duplicates are preserved and empty input gives empty output. Existing
    columns are passed through unless an added column of the same name replaces them.
    """
    metrics_df = with_text_metrics(
        docs, text, partial(_measure, rules), _METRICS_SCHEMA
    )
    n_words = F.col("n_words")
    covered_fraction = F.col("covered_words") / F.greatest(n_words, F.lit(1))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_window_percent * n_words
    )
    passages_ok = (covered_fraction <= rules.max_covered_fraction) & (
        F.col("longest_repeat") <= rules.max_longest_repeat
    )
    return metrics_df.withColumns(
        {
            "covered_fraction": covered_fraction,
            "base_failed": base_failed,
            "kept": ~base_failed & passages_ok,
        }
    )


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a sequence. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    rank = np.empty(size, np.int64)
    keys, prefix_length = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffixes = order[tied[key_order]]
        keys = keys[key_order]
        order[tied] = suffixes
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[suffixes] = np.maximum.accumulate(tied * is_group_start)
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + prefix_length]
        prefix_length *= 2
    return order


def longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Symbols must be non-negative integers. The length is the depth of the innermost longest common prefix
    (LCP) interval around the suffix, i.e. the larger of its LCPs with its two suffix array neighbours.
    """
    symbols = np.append(symbols, [-1, -2])
    order = suffix_array(symbols)
    predecessors = np.empty_like(order)
    predecessors[order] = np.roll(order, 1)
    lcp = _common_prefix_lengths(symbols, predecessors)
    lcp[predecessors] = np.maximum(lcp[predecessors], lcp)
    return lcp[:-2]


def _common_prefix_lengths(symbols: np.ndarray, predecessors: np.ndarray) -> np.ndarray:
    """Compute the LCP length of each suffix and its predecessor in the suffix array.

    A match that continues the previous position's match ends at the same index, so only
    left-maximal repeats need comparing. They are compared in blocks of doubling width.
    """
    positions = np.arange(len(symbols))
    matches = symbols == symbols[predecessors]
    is_continuation = np.concatenate(
        [[False], matches[:-1] & (predecessors[1:] == predecessors[:-1] + 1)]
    )
    ends = positions + matches
    active = np.flatnonzero(matches & ~is_continuation)
    width = 1
    while len(active):
        block_indices = ends[active, None] + np.arange(width)
        shift = (predecessors[active] - active)[:, None]
        is_equal = symbols.take(block_indices, mode="clip") == symbols.take(
            block_indices + shift, mode="clip"
        )
        all_equal = is_equal.all(axis=1)
        ends[active] += np.where(all_equal, width, is_equal.argmin(axis=1))
        active, width = active[all_equal], 2 * width
    return np.maximum.accumulate(ends) - positions


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by any repeat of at least ``min_length``."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _covered_spans(covered: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a coverage mask to a list of spans per text, relative to the text's first word."""
    spans = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2)
    span_offsets = np.searchsorted(spans[:, 0], offsets)
    spans = spans - np.repeat(offsets[:-1], np.diff(span_offsets))[:, None]
    return pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays(list(spans.T), ["start", "end"])
    )


def _measure(rules: RepetitionRules, texts: pa.Array) -> Columns:
    words = Words(texts)
    encoded = words.strings().dictionary_encode()
    # Give each text a disjoint symbol range and its own sentinel, so one suffix array covers the whole batch.
    symbol_bases = np.arange(len(texts)) * (len(encoded.dictionary) + 1)
    symbols, offsets = words.with_ends(
        symbol_bases[words.owners] + encoded.indices.to_numpy() + 1, symbol_bases
    )
    repeat_lengths = longest_repeats(symbols)
    in_passage = _repeat_coverage_mask(repeat_lengths, rules.min_passage)
    return {
        "n_words": words.counts,
        "word_chars": words.count_bytes(
            words.in_word & is_code_point_start(words.data)
        ),
        "n_symbols": words.count_bytes(is_any_of(words.data, SYMBOLS)),
        "n_dup_lines": words.line_counts()[1],
        "n_repeat_words": segment_sums(
            _repeat_coverage_mask(repeat_lengths, rules.window), offsets
        ),
        "covered_words": segment_sums(in_passage, offsets),
        "longest_repeat": np.maximum.reduceat(repeat_lengths, offsets[:-1]),
        "repeat_spans": _covered_spans(in_passage, offsets),
    }
