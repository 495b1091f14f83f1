"""Compute exact corpus word counts and encode documents as language model symbols.

Text is tokenized into ASCII-lowercased words followed by one end-of-sequence (EOS) token. The most
frequent words each have a dedicated symbol. All other words share the symbol of their suffix bucket
and split its probability in proportion to their counts, so the model covers a vocabulary of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelab.functions.columns import column
from rarelab.llm.batches import (
    Columns,
    arrow_schema,
    to_binary_array,
    from_binary_array,
    record_batch,
    segment_sums,
    text_slices,
    with_text_metrics,
)
from rarelab.llm.gated_network import END
from rarelab.llm.words import Words, mix64
from rarelab.sources.folders import materialize

SMOOTHING = 0.5
N_SUFFIX_BUCKETS = 512
COUNT_SLICE_BYTES = 4 << 20

_COUNTS_SCHEMA = "word binary, ending int, count bigint"
_ENCODED_SCHEMA = (
    "symbols binary, n_tokens bigint, n_known bigint, log_counts double, log_symbol_counts double, "
    "rare array<struct<word: binary, times: bigint>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Size-bounded part of the vocabulary sent to tasks: the most frequent ``words`` and per-symbol counts."""

    words: pa.Array
    counts: np.ndarray
    n_ends: int
    word_symbols: np.ndarray
    ending_symbols: np.ndarray
    symbol_counts: np.ndarray

    def encode(self, texts: pa.Array) -> Columns:
        """Return each text's symbols, log-count sums and ``rare`` words, which are scored as unseen at this stage."""
        words = Words(texts, lower=True)
        encoded = words.strings().dictionary_encode()
        codes = encoded.indices.to_numpy()
        ranks = pc.index_in(encoded.dictionary, self.words).fill_null(-1).to_numpy()
        counts = np.append(self.counts, 0)[ranks]
        symbols = self.ending_symbols[_hash_suffixes(encoded.dictionary)]
        in_shortlist = (ranks >= 0) & (ranks < len(self.word_symbols))
        symbols[in_shortlist] = self.word_symbols[ranks[in_shortlist]]
        sequence, offsets = words.with_ends(symbols[codes], END)

        is_rare = (ranks < 0)[codes]
        pairs, freqs = np.unique(
            words.owners[is_rare] << 32 | codes[is_rare], return_counts=True
        )
        rare = pa.StructArray.from_arrays(
            [encoded.dictionary.take(pairs & 0xFFFFFFFF), freqs], ["word", "times"]
        )
        log_counts = segment_sums(np.log10(counts + SMOOTHING)[codes], words.offsets)
        return {
            "symbols": to_binary_array(sequence, offsets),
            "n_tokens": words.counts + 1,
            "n_known": segment_sums(~is_rare, words.offsets) + (self.n_ends > 0),
            "log_counts": log_counts + np.log10(self.n_ends + SMOOTHING),
            "log_symbol_counts": segment_sums(
                np.log10(self.symbol_counts)[sequence], offsets
            ),
            "rare": pa.ListArray.from_arrays(
                np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)), rare
            ),
        }


@dataclass(frozen=True)
class Vocabulary:
    """Full corpus counts: the lexicon, a materialized table of ``rare`` words outside it, and totals including EOS."""

    lexicon: Lexicon
    rare: DataFrame
    n_tokens: int
    n_distinct: int


def count_words(
    docs: DataFrame,
    *,
    shortlist: int = 2048,
    lexicon_words: int = 1 << 18,
    text: str = "text",
) -> Vocabulary:
    """Count all tokens, pre-aggregating within each task. A null text contributes only an EOS token.

    The ``shortlist`` most frequent words get dedicated symbols. At most ``lexicon_words`` words are sent
    to tasks; the remaining counts are looked up with a join, which gives the same result.
    """
    if not 0 <= shortlist <= min(lexicon_words, 2**16 - N_SUFFIX_BUCKETS - 1):
        raise ValueError(
            "the shortlist must fit in the lexicon, and its symbols in 16 bits"
        )
    texts = docs.select(column(text).cast("string"))
    partial_counts = texts.mapInArrow(
        partial(_count_partition, arrow_schema(_COUNTS_SCHEMA)), _COUNTS_SCHEMA
    )
    counts = materialize(
        partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))
    )
    words = counts.filter(F.col("word").isNotNull())
    histogram = (
        words.groupBy("count")
        .agg(F.count("*").alias("n"))
        .orderBy(F.desc("count"))
        .take(lexicon_words + 1)
    )
    cumulative = zip(histogram, accumulate(row["n"] for row in histogram))
    rare_threshold = next(
        (row["count"] for row, n_words in cumulative if n_words > lexicon_words), 0
    )
    frequent = words.filter(F.col("count") > rare_threshold).toArrow()

    totals, distinct = np.zeros((2, N_SUFFIX_BUCKETS + 1), np.int64)
    for bucket, n_tokens, n_distinct in (
        counts.groupBy("ending").agg(F.sum("count"), F.count("*")).collect()
    ):
        totals[bucket], distinct[bucket] = n_tokens, n_distinct
    rare = words.filter(F.col("count") <= rare_threshold).select("word", "count")
    return Vocabulary(
        _build_lexicon(frequent, shortlist, totals, distinct),
        rare,
        int(totals.sum()),
        int(distinct.sum()),
    )


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, *, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode documents with the lexicon and materialize the result with ``doc_id`` and a unique ``row`` ID."""
    texts = docs.select(column(key).alias("doc_id"), column(text).alias("text"))
    encoded = with_text_metrics(
        texts, "text", vocabulary.lexicon.encode, _ENCODED_SCHEMA, COUNT_SLICE_BYTES
    ).drop("text")
    return materialize(encoded.withColumn("row", F.monotonically_increasing_id()))


def rare_word_totals(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the ``n_known`` and ``log_counts`` increments for each ``row`` with in-vocabulary rare words."""
    matched_df = encoded_df.select("row", F.inline("rare")).join(
        vocabulary.rare, "word"
    )
    delta = F.col("times") * F.log10(1 + F.col("count") / SMOOTHING)
    return matched_df.groupBy("row").agg(
        F.sum("times").alias("rare_known"), F.sum(delta).alias("rare_log_counts")
    )


def _hash_suffixes(words: pa.Array) -> np.ndarray:
    """Bucket each word by a hash of its last two bytes, which capture inflection or trailing punctuation."""
    data, offsets = from_binary_array(words, np.uint8)
    last_idx = offsets[1:] - 1
    suffixes = (
        data[np.maximum(last_idx - 1, offsets[:-1])].astype(np.uint64) << 8
        | data[last_idx]
    )
    return (mix64(suffixes) % N_SUFFIX_BUCKETS).astype(np.int32)


def _count_partition(
    schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts for each slice of texts. EOS is counted as a null word in an extra suffix bucket."""
    for texts in (batch[0] for batch in batches):
        yield record_batch(
            {"word": [None], "ending": [N_SUFFIX_BUCKETS], "count": [len(texts)]},
            schema,
        )
        for chunk in text_slices(texts, COUNT_SLICE_BYTES):
            words, counts = (
                Words(texts[chunk], lower=True).strings().value_counts().flatten()
            )
            yield record_batch(
                {"word": words, "ending": _hash_suffixes(words), "count": counts},
                schema,
            )


def _build_lexicon(
    frequent: pa.Table, shortlist: int, totals: np.ndarray, distinct: np.ndarray
) -> Lexicon:
    frequent = frequent.sort_by([("count", "descending"), ("word", "ascending")])
    counts = frequent["count"].to_numpy()
    n_eos = int(totals[N_SUFFIX_BUCKETS])
    shortlist_counts = counts[:shortlist] + SMOOTHING
    # Reserve probability mass for one unseen word in each suffix bucket.
    bucket_counts = (totals + SMOOTHING * (distinct + 1))[:N_SUFFIX_BUCKETS]
    bucket_counts -= np.bincount(
        frequent["ending"].to_numpy()[:shortlist], shortlist_counts, N_SUFFIX_BUCKETS
    )
    smoothed_counts = np.concatenate([shortlist_counts, bucket_counts])
    order = np.argsort(-smoothed_counts, kind="stable")
    symbols = (np.argsort(order) + 1).astype("<u2")
    words = frequent["word"].combine_chunks().cast(pa.large_binary())
    symbol_counts = np.append(n_eos + SMOOTHING, smoothed_counts[order])
    return Lexicon(
        words, counts, n_eos, *np.split(symbols, [len(shortlist_counts)]), symbol_counts
    )
