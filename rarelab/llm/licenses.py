"""Detect known license notices in text and report their spans and template coverage."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.llm.batches import Columns, with_text_metrics
from rarelab.llm.license_templates import Template, standard_templates
from rarelab.llm.patience import Match, align
from rarelab.llm.words import Words, in_range, is_code_point_start

# Maximum match length, as a multiple of the template's word count.
MAX_SPAN_RATIO = 1.5

_MATCHES_SCHEMA = "licenses array<struct<license: string, coverage: double, matched_words: int, start: bigint, end: bigint>>"


class _EncodedTemplate(NamedTuple):
    """A template encoded as word IDs. ``needed`` is the minimum number of words that must match."""

    license: str
    words: list[int]
    required: frozenset[int]
    needed: int


class _LicenseMatch(NamedTuple):
    """A qualifying alignment. ``merit`` is its score: matched words minus missing and inserted words."""

    merit: int
    first: int
    last: int
    matched: int
    pattern: _EncodedTemplate


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    *,
    min_coverage: float = 0.75,
    text: str = "text",
) -> DataFrame:
    """Add ``licenses`` (all matches in the full text, best first) and the top match's ``license`` and ``coverage``.

    Matching ignores case, punctuation and line breaks. Coverage is the fraction of template words matched
    by patience alignment. Spans are end-exclusive code point offsets. Among overlapping matches, the one
    with the highest score is kept, with ties broken by earliest position and then by template order.

    Null text or text without a notice gets an empty list, a null license and coverage 0. No shuffle is
    needed, duplicate rows are preserved, and existing columns with the same names are overwritten.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must lie in (0, 1]")
    scanner = _LicenseScanner(
        standard_templates() if templates is None else templates, min_coverage
    )
    best_match = F.get("licenses", 0)
    return with_text_metrics(docs, text, scanner.scan, _MATCHES_SCHEMA).withColumns(
        {
            "license": best_match["license"],
            "coverage": F.coalesce(best_match["coverage"], F.lit(0.0)),
        }
    )


def _is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of a-z, 0-9 and all non-ASCII characters except Latin-1 symbols and general punctuation."""
    mask = in_range(data, "a", "z") | in_range(data, "0", "9") | (data >= 0x80)
    for lead_byte, length in ((0xC2, 2), (0xE2, 3)):
        mask[
            np.minimum(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(length),
                len(data) - 1,
            )
        ] = False
    return mask


class _LicenseScanner:
    """Template matcher that only aligns windows with enough template words. This prefilter has no false negatives."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        texts = [
            part
            for template in templates
            for part in (template.text, template.required)
        ]
        words = Words(
            pa.array(texts, pa.string()), lower=True, letters=_is_alphanumeric
        )
        self.vocabulary, word_ids = np.unique(words.hashes(), return_inverse=True)
        encoded = [
            word_ids[start:end].tolist() for start, end in pairwise(words.offsets)
        ]
        self.patterns = [
            _EncodedTemplate(
                template.license,
                ids,
                frozenset(required),
                math.ceil(min_coverage * len(ids) - 1e-9),
            )
            for template, ids, required in zip(templates, encoded[0::2], encoded[1::2])
        ]
        if not all(
            pattern.words and pattern.required <= set(pattern.words)
            for pattern in self.patterns
        ):
            raise ValueError(
                "every template needs words, and its required words must be among them"
            )

    def scan(self, texts: pa.Array) -> Columns:
        words = Words(texts, lower=True, letters=_is_alphanumeric)
        vocab_size = len(self.vocabulary)
        word_ids = (
            pc.index_in(words.hashes(), pa.array(self.vocabulary))
            .fill_null(vocab_size)
            .to_numpy()
        )
        in_vocab = word_ids < vocab_size
        doc_indices, inverse = np.unique(words.owners[in_vocab], return_inverse=True)
        counts = np.zeros((vocab_size, len(doc_indices)), np.int32)
        np.add.at(
            counts.ravel(),
            word_ids[in_vocab].astype(np.int64) * len(doc_indices) + inverse,
            np.int32(1),
        )

        matches = [[] for _ in range(len(texts))]
        for pattern in self.patterns:
            pattern_ids, pattern_counts = np.unique(pattern.words, return_counts=True)
            has_enough_words = (
                np.minimum(counts[pattern_ids], pattern_counts[:, None]).sum(axis=0)
                >= pattern.needed
            )
            for doc_index in doc_indices[
                has_enough_words & counts[list(pattern.required)].all(axis=0)
            ]:
                matches[doc_index] += _find_matches(
                    pattern, word_ids, range(*words.offsets[doc_index : doc_index + 2])
                )
        return {
            "licenses": [
                _resolve_overlaps(found, words, i) if found else []
                for i, found in enumerate(matches)
            ]
        }


def _find_matches(
    pattern: _EncodedTemplate, word_ids: np.ndarray, bounds: range
) -> Iterator[_LicenseMatch]:
    """Yield matches by aligning each window that starts with a template word and contains enough template words."""
    max_span = math.floor(MAX_SPAN_RATIO * len(pattern.words))
    hits = bounds.start + np.flatnonzero(
        np.isin(word_ids[bounds.start : bounds.stop], pattern.words, kind="table")
    )
    hits_per_window = np.searchsorted(hits, hits + max_span) - np.arange(len(hits))
    min_start = bounds.start
    for start in hits[hits_per_window >= pattern.needed].tolist():
        window = (
            word_ids[start : min(start + max_span, bounds.stop)].tolist()
            if start >= min_start
            else []
        )
        if not window or not pattern.required.issubset(window):
            continue
        alignment: list[Match] = align(window, pattern.words)
        if len(alignment) >= pattern.needed and pattern.required <= {
            pattern.words[index] for _, index in alignment
        }:
            first = start + alignment[0][0]
            last = start + alignment[-1][0]
            score = 3 * len(alignment) - len(pattern.words) - (last - first + 1)
            yield _LicenseMatch(score, first, last, len(alignment), pattern)
            if score == len(pattern.words):
                min_start = last + 1


def _resolve_overlaps(
    matches: list[_LicenseMatch], words: Words, doc_index: int
) -> list[dict]:
    """Greedily select non-overlapping matches by score and return them with their code point spans."""
    first_word = words.offsets[doc_index]
    first_byte = words.byte_offsets[doc_index]
    char_offsets = (
        np.flatnonzero(
            is_code_point_start(
                words.data[first_byte : words.byte_offsets[doc_index + 1]]
            )
        )
        + first_byte
    )
    covered = np.zeros(words.counts[doc_index], bool)
    results = []
    for match in sorted(matches, key=lambda match: (-match.merit, match.first)):
        span = covered[match.first - first_word : match.last - first_word + 1]
        if not span.any():
            span[:] = True
            start, end = np.searchsorted(
                char_offsets, [words.starts[match.first], words.ends[match.last]]
            ).tolist()
            metrics = {
                "coverage": match.matched / len(match.pattern.words),
                "matched_words": match.matched,
            }
            results.append(
                {"license": match.pattern.license, "start": start, "end": end} | metrics
            )
    return results
