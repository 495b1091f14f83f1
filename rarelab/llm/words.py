"""Words and shingles of many texts at once. A word is a run of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelab.llm.batches import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters that are common in markup and spam, and rare in prose.
SYMBOLS = b"#*$%&|<>"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column) -> Column:
    """The number of words, 0 for null, computed without Python."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "bigint"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit numbers in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... counted afresh in each of the consecutive runs of these lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie between two ASCII characters, both included."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_any_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Which bytes are one of a few ASCII characters."""
    found = np.zeros(len(data), bool)
    for character in characters:
        found |= data == character
    return found


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text are the first of a code point."""
    return data & 0xC0 != 0x80


def _is_non_whitespace(data: np.ndarray) -> np.ndarray:
    return (data != ord(" ")) & ~in_range(data, "\t", "\r")


class Words:
    """The words of several texts, as byte ranges of one UTF-8 buffer. A null text has none.

    Each text is followed by a line feed in ``data``. Text ``i`` takes the bytes from ``byte_offsets[i]``
    and the words from ``offsets[i]``. ``lower`` folds A to Z only.
    """

    def __init__(
        self,
        texts: pa.Array,
        *,
        lower: bool = False,
        letters: Callable[[np.ndarray], np.ndarray] = _is_non_whitespace,
    ) -> None:
        nothing = pa.scalar("", texts.type)
        line_feed = pa.scalar("\n", texts.type)
        ended = pc.binary_join_element_wise(
            texts, nothing, line_feed, null_handling="replace"
        )
        data, self.byte_offsets = from_binary_array(ended, np.uint8)
        self.data = (
            data | in_range(data, "A", "Z").view(np.uint8) * np.uint8(0x20)
            if lower
            else data
        )
        self.in_word = letters(self.data)
        self._edges = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The number of the text that each word stands in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def count_bytes(self, chosen: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are chosen."""
        return segment_sums(chosen, self.byte_offsets)

    def strings(self) -> pa.Array:
        """The bytes of each word."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def with_ends(
        self, values: np.ndarray, end: int | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """One value per word with ``end`` put after each text, and the texts' offsets in that array."""
        return np.insert(values, self.offsets[1:], end), lengths_to_offsets(
            self.counts + 1
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of all bytes of each word, the same in every process."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eight_from = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        heads = eight_from[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long = np.flatnonzero(lengths > 8)
        further = (lengths[long] - 1) // 8
        word = np.repeat(long, further)
        skipped = 8 * (segment_positions(further) + 1)
        chunks = (
            eight_from[self.starts[word] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word] - skipped, 8)]
        )
        placed = mix64(chunks ^ mix64(skipped.view(np.uint64)))
        hashes[long] = mix64(
            hashes[long] + np.add.reduceat(placed, lengths_to_offsets(further)[:-1])
        )
        return hashes

    def shingles(self, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The 64-bit hashes of all windows of ``width`` words, and each text's offset among them.

        A text with fewer words has its whole sequence as its one shingle, and one without words has none.
        """
        counts = np.where(self.counts > 0, np.maximum(self.counts - width + 1, 1), 0)
        # Zeros after each text keep a short text's window from reaching into the next.
        spaced = np.zeros(len(self.starts) + width * (len(counts) + 1), np.uint64)
        spaced[np.arange(len(self.starts)) + width * self.owners] = self.hashes()
        windows = np.full(len(spaced) - width, seed % 2**64, np.uint64)
        for shift in range(width):
            windows = windows * GOLDEN_GAMMA + spaced[shift : shift + len(windows)]
        firsts = self.offsets[:-1] + width * np.arange(len(counts))
        return mix64(
            windows[np.repeat(firsts, counts) + segment_positions(counts)]
        ), lengths_to_offsets(counts)

    def line_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text, the lines that hold a word, and how many of those equal an earlier line."""
        bounds = np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])
        worded = np.diff(np.searchsorted(self.starts, bounds)) > 0
        codes = (
            to_binary_array(self.data, bounds)
            .dictionary_encode()
            .indices.to_numpy()[worded]
        )
        owners = np.searchsorted(self.byte_offsets, bounds[:-1][worded], "right") - 1
        distinct = np.unique(owners * len(bounds) + codes) // len(bounds)
        lines = np.bincount(owners, minlength=len(self.counts))
        return lines, lines - np.bincount(distinct, minlength=len(self.counts))
