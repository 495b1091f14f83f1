"""Bottom-k sketches of shingle sets, with pairwise comparison of a few hundred sketches within a task.

See Broder, "On the Resemblance and Containment of Documents" (1997).
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from rarelab.llm.batches import (
    Columns,
    to_binary_array,
    lengths_to_offsets,
    segment_sums,
)
from rarelab.llm.words import Words, segment_positions

CELLS_PER_STEP = 1 << 21
_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if the Jaccard similarity of their shingles is at least ``percent``.

    Shingles of ``shingle_words`` words are hashed to 64 bits; a sketch holds a set's ``sketch_size`` smallest hashes.
    The sketch filter's false negative rate is at most ``miss_chance`` at the threshold, and lower above it.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-9
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_agreement < 1
        ):
            raise ValueError(
                "shingles need words, percent must lie in (0, 100], and a low one needs a larger sketch"
            )

    @property
    def min_agreement(self) -> int:
        """Minimum number of shared hashes in a full union sketch: the binomial quantile at ``miss_chance``."""
        size = self.sketch_size
        threshold = self.percent / 100
        pmf = (
            math.comb(size, n) * threshold**n * (1 - threshold) ** (size - n)
            for n in range(size + 1)
        )
        return next(
            n for n, cdf in enumerate(accumulate(pmf)) if cdf > self.miss_chance
        )

    def measure(self, texts: pa.Array) -> Columns:
        """Compute each text's sorted distinct ``shingles``, with their count, 128-bit ``digest`` and ``sketch``."""
        hashes, offsets = Words(texts, lower=True).shingles(
            self.shingle_words, self.seed
        )
        hashes = hashes.view(np.int64)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = (hashes != np.roll(hashes, 1)) | (
            segment_positions(np.diff(offsets)) == 0
        )
        hashes, sizes = hashes[is_first], segment_sums(is_first, offsets)
        offsets, sketch_sizes = lengths_to_offsets(sizes), np.minimum(
            sizes, self.sketch_size
        )
        sketches = hashes[
            np.repeat(offsets[:-1], sketch_sizes) + segment_positions(sketch_sizes)
        ]
        return {
            "shingles": to_binary_array(hashes, offsets),
            "n_shingles": sizes,
            "digest": [
                hashlib.sha256(hashes[start:end]).digest()[:16]
                for start, end in pairwise(offsets.tolist())
            ],
            "sketch": pa.ListArray.from_arrays(
                lengths_to_offsets(sketch_sizes), sketches
            ),
        }

    def plausible(
        self, candidates: np.ndarray, sizes: np.ndarray, sketches: np.ndarray
    ) -> np.ndarray:
        """Filter a mask of candidate pairs by size ratio and union sketch overlap. ``sketches`` is concatenated."""
        sketch_sizes = np.minimum(sizes, self.sketch_size)
        smaller = np.minimum.outer(sizes, sizes)
        larger = np.maximum.outer(sizes, sizes)
        min_overlap = np.minimum(
            self.min_agreement, (self.percent * larger + 99) // 100
        )
        passed = (
            candidates
            & (100 * smaller >= self.percent * larger)
            & (pairwise_intersection_sizes(sketches, sketch_sizes) >= min_overlap)
        )

        padded = np.full((len(sizes), self.sketch_size), _PADDING)
        padded[np.arange(self.sketch_size) < sketch_sizes[:, None]] = sketches
        pairs = np.argwhere(passed)
        for batch in np.array_split(
            pairs, 1 + pairs.size * self.sketch_size // CELLS_PER_STEP
        ):
            merged = np.sort(padded[batch].reshape(len(batch), 2 * self.sketch_size))
            is_shared = (merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != _PADDING)
            in_union_sketch = (
                np.cumsum(~is_shared, axis=1, dtype=np.int16) < self.sketch_size
            )
            passed[*batch.T] = (is_shared & in_union_sketch).sum(axis=1) >= min_overlap[
                *batch.T
            ]
        return passed

    def linked(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Flag the pairs whose exact Jaccard similarity meets the threshold, given concatenated shingle sets."""
        overlap = pairwise_intersection_sizes(shingles, sizes)
        return 100 * overlap >= self.percent * (np.add.outer(sizes, sizes) - overlap)


def pairwise_intersection_sizes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of each pair of different sets with a blockwise incidence matrix product."""
    order = np.argsort(values)
    values = values[order]
    set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[order]
    is_duplicate = np.concatenate([[False], values[1:] == values[:-1], [False]])
    is_shared = is_duplicate[:-1] | is_duplicate[1:]
    set_ids = set_ids[is_shared]
    columns = np.cumsum(~is_duplicate[:-1][is_shared]) - 1

    counts = np.zeros((len(sizes), len(sizes)), np.int64)
    block_size = CELLS_PER_STEP // len(sizes)
    n_columns = columns.max(initial=-1) + 1
    for start in range(0, n_columns, block_size):
        block = slice(*np.searchsorted(columns, [start, start + block_size]))
        incidence = np.zeros(
            (len(sizes), min(block_size, n_columns - start)), np.float32
        )
        incidence[set_ids[block], columns[block] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int64)
    return counts


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
