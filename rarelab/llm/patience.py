"""Patience diff alignment of two word sequences."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchor candidates. Their longest common subsequence
    is kept, and the gaps between anchors are aligned the same way, since a globally frequent word may be
    unique within a gap. In each gap, a common prefix or suffix next to an existing anchor is tried first,
    then unique words, and finally the rarest shared word.
    """
    matches = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        anchors = (
            _find_anchors(text, text_span, template, template_span)
            if text_span and template_span
            else []
        )
        if anchors:
            matches += anchors
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            gaps += [
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Match]) -> list[Match]:
    """Find a longest subsequence of pairs with strictly increasing second elements, using patience sorting."""
    tail_values = []
    tail_indices = []
    predecessors = []
    for index, (_, value) in enumerate(pairs):
        pile = bisect_left(tail_values, value)
        predecessors.append(tail_indices[pile - 1] if pile else None)
        tail_values[pile : pile + 1], tail_indices[pile : pile + 1] = [value], [index]
    subsequence = []
    index = tail_indices[-1] if tail_indices else None
    while index is not None:
        subsequence.append(pairs[index])
        index = predecessors[index]
    return subsequence[::-1]


def _find_anchors(
    text: Sequence[Hashable],
    text_span: range,
    template: Sequence[Hashable],
    template_span: range,
) -> list[Match]:
    # Extending an existing anchor is more reliable than matching a unique word further away.
    if text_span.start and (
        run := _common_run(text, text_span, template, template_span)
    ):
        return run
    if text_span.stop < len(text) and (
        run := _common_run(text, text_span[::-1], template, template_span[::-1])
    ):
        return run[::-1]
    template_index = _index_word_positions(template, template_span)
    shared = [
        (positions, template_index[word])
        for word, positions in _index_word_positions(text, text_span).items()
        if word in template_index
    ]
    if unique := [
        (left[0], right[0]) for left, right in shared if len(left) == len(right) == 1
    ]:
        return longest_increasing_subsequence(unique)
    rarest = min(
        shared,
        key=lambda positions: len(positions[0]) * len(positions[1]),
        default=None,
    )
    return [(rarest[0][0], rarest[1][0])] if rarest else []


def _common_run(
    text: Sequence[Hashable],
    text_span: range,
    template: Sequence[Hashable],
    template_span: range,
) -> list[Match]:
    run = []
    for text_pos, template_pos in zip(text_span, template_span):
        if text[text_pos] != template[template_pos]:
            break
        run.append((text_pos, template_pos))
    return run


def _index_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for position in span:
        positions[words[position]].append(position)
    return positions
