"""Document fingerprints using b-bit one-permutation MinHash with optimal densification.

See Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for Fast
and Accurate Minwise Hashing" (2017); and Li and König, "b-Bit Minwise Hashing" (2010).
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelab.llm.batches import Columns, to_binary_array, compute_text_metrics
from rarelab.llm.words import GOLDEN_GAMMA, Words, mix64

_EMPTY_BIN = np.iinfo(np.uint64).max


@dataclass(frozen=True)
class Fingerprinter:
    """Computes and compares ``bins * bits``-bit fingerprints. Only those with identical settings are comparable.

    ``fingerprint`` and ``likeness`` return column expressions, so they need no shuffle, leave other columns
    unchanged, and have no special handling for duplicate rows or empty DataFrames.
    """

    bins: int = 256
    bits: int = 4
    shingle_words: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8)
            or self.bins < 1
            or self.bins * self.bits % 32
            or self.shingle_words < 1
        ):
            raise ValueError(
                "bits must be 1, 2, 4 or 8, bins * bits a multiple of 32, and shingle_words positive"
            )

    def fingerprint(self, text: Column) -> Column:
        """Return the bit-packed fingerprint of all word shingles in a text, after lowercasing ASCII letters.

        A text shorter than the shingle size is treated as one shingle. Null and blank texts get an all-zero
        fingerprint, so they match each other but no other text.
        """
        return compute_text_metrics(text, self._measure, "fingerprint binary")[
            "fingerprint"
        ]

    def likeness(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity in [0, 1] from two fingerprints. Return null if either is null.

        The estimate corrects for chance collisions, which occur with probability ``1 / 2 ** bits`` per bin.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 32, self.bits))

        def add_mismatches(acc: Column, start: Column) -> Column:
            lhs, rhs = (
                F.conv(F.hex(F.substring(side, start, 4)), 16, 10).cast("bigint")
                for side in (left, right)
            )
            bit_planes = (
                F.shiftright(lhs.bitwiseXOR(rhs), shift) for shift in range(self.bits)
            )
            return acc + F.bit_count(
                reduce(lambda a, b: a.bitwiseOR(b), bit_planes).bitwiseAND(low_bit_mask)
            )

        def estimate_similarity(mismatches: Column) -> Column:
            baseline_mismatches = self.bins * (1.0 - 2.0**-self.bits)
            return F.when(mismatches > baseline_mismatches, 0.0).otherwise(
                1.0 - mismatches / baseline_mismatches
            )

        return F.aggregate(
            F.lit(list(range(1, self.bins * self.bits // 8, 4))),
            F.lit(0),
            add_mismatches,
            estimate_similarity,
        )

    def minima(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum shingle hash per text and bin, densified by filling empty bins from non-empty ones."""
        hashes, offsets = Words(texts, lower=True).shingles(
            self.shingle_words, self.seed
        )
        doc_indices = np.repeat(np.arange(len(texts)), np.diff(offsets))
        bins = ((hashes >> 32) * np.uint64(self.bins) >> 32).view(np.int64)
        min_hashes = np.full((len(texts), self.bins), _EMPTY_BIN)
        np.minimum.at(min_hashes.ravel(), doc_indices * self.bins + bins, hashes)
        min_hashes[np.diff(offsets) == 0] = 0

        densified = min_hashes.copy()
        rows, empty_bins = np.nonzero(min_hashes == _EMPTY_BIN)
        for probe_bins in self._donors:
            if not len(rows):
                break
            fill_values = densified[rows, empty_bins] = min_hashes[
                rows, probe_bins[empty_bins]
            ]
            rows = rows[fill_values == _EMPTY_BIN]
            empty_bins = empty_bins[fill_values == _EMPTY_BIN]
        return densified

    @cached_property
    def _donors(self) -> np.ndarray:
        """Random per-bin probe order for densification. Row ``n`` holds the ``n``-th bin each empty bin probes."""
        counters = np.arange(1, self.bins**2 + 1, dtype=np.uint64).reshape(
            self.bins, self.bins
        )
        return np.argsort(
            mix64(counters * GOLDEN_GAMMA + np.uint64(self.seed % 2**64)), axis=0
        )

    def _measure(self, texts: pa.Array) -> Columns:
        low_bits = self.minima(texts).astype(np.uint8).reshape(
            -1, 8 // self.bits
        ) & np.uint8(2**self.bits - 1)
        packed = reduce(
            operator.or_,
            (
                field << self.bits * position
                for position, field in enumerate(low_bits.T)
            ),
        )
        return {
            "fingerprint": to_binary_array(
                packed, np.arange(len(texts) + 1) * (self.bins * self.bits // 8)
            )
        }
