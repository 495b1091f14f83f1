"""First-fit and best-fit decreasing bin packing within a single task, in logarithmic time per item."""

from __future__ import annotations

import numpy as np


class MaxSegmentTree:
    """Array-backed segment tree in which each internal node stores the maximum of its children."""

    def __init__(self, size: int, value: int) -> None:
        self._first_leaf = 1 << max(size - 1, 0).bit_length()
        self._nodes = [value] * (2 * self._first_leaf)

    def __getitem__(self, place: int) -> int:
        return self._nodes[self._first_leaf + place]

    def __setitem__(self, place: int, value: int) -> None:
        nodes = self._nodes
        node = self._first_leaf + place
        while node and nodes[node] != value:
            nodes[node] = value
            value = max(value, nodes[node ^ 1])
            node = node >> 1

    def first_at_least(self, value: int) -> int:
        """Return the index of the first element that is at least ``value``. Such an element must exist."""
        nodes, node = self._nodes, 1
        while node < self._first_leaf:
            node = 2 * node + (nodes[2 * node] < value)
        return node - self._first_leaf


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the first bin they fit in. Return each item's bin and offset.

    A segment tree tracks the remaining capacity of each bin. Items of equal length keep their input order.
    """
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    remaining = MaxSegmentTree(len(lengths), capacity)
    for item_idx, length in _sort_by_length_desc(lengths, capacity):
        bin_idx = remaining.first_at_least(length)
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - remaining[bin_idx]
        remaining[bin_idx] -= length
    return bins, offsets


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign items, longest first, to the fullest bin they fit in. Return each item's bin and offset.

    The segment tree is indexed by remaining capacity: leaf ``i`` stores ``i`` while some bin has that much
    space left. A lookup therefore costs O(log capacity) regardless of the number of bins. See Ding et al.,
    "Fewer Truncations Improve Language Modeling" (2024).
    """
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_remaining: list[list[int]] = [[] for _ in range(capacity + 1)]
    capacity_tree = MaxSegmentTree(capacity + 1, 0)
    n_bins = 0
    capacity_tree[capacity] = capacity
    for item_idx, length in _sort_by_length_desc(lengths, capacity):
        remaining = capacity_tree.first_at_least(length)
        if remaining == capacity:
            bin_idx, n_bins = n_bins, n_bins + 1
        else:
            bin_idx = bins_by_remaining[remaining].pop()
            capacity_tree[remaining] = remaining if bins_by_remaining[remaining] else 0
        bins[item_idx], offsets[item_idx] = bin_idx, capacity - remaining
        bins_by_remaining[remaining - length].append(bin_idx)
        capacity_tree[remaining - length] = remaining - length
    return bins, offsets


def _sort_by_length_desc(lengths: np.ndarray, capacity: int) -> zip:
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    order = np.argsort(-lengths, kind="stable")
    return zip(order.tolist(), lengths[order].tolist())
