"""Patience diff: align two sequences, anchoring on the items that occur exactly once in each."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import pairwise

Match = tuple[int, int]


def patience_diff(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of matching items, strictly increasing in both sequences."""
    matches: list[Match] = []
    regions = [(0, len(left), 0, len(right))]
    while regions:
        i, left_end, j, right_end = regions.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        anchors = [
            (i + a, j + b)
            for a, b in _longest_increasing_subsequence(
                _find_anchors(left[i:left_end], right[j:right_end])
            )
        ]
        if anchors:
            matches += anchors
            boundaries = [(i - 1, j - 1), *anchors, (left_end, right_end)]
            regions += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in pairwise(boundaries)
                if min(c - a, d - b) > 1
            ]
    return sorted(matches)


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return index pairs of items that occur once on each side, falling back to pairing equal items in order."""
    right_positions: dict[Hashable, list[int]] = {}
    for j in reversed(range(len(right))):
        right_positions.setdefault(right[j], []).append(j)
    left_counts = Counter(left)
    common = [(i, item) for i, item in enumerate(left) if item in right_positions]
    unique = [
        (i, right_positions[item][0])
        for i, item in common
        if left_counts[item] == len(right_positions[item]) == 1
    ]
    return unique or [
        (i, right_positions[item].pop()) for i, item in common if right_positions[item]
    ]


def _longest_increasing_subsequence(matches: Sequence[Match]) -> list[Match]:
    """Return the longest subsequence of `matches` whose right indices also increase, using patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = []
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile : pile + 1] = [(match, chains[pile - 1] if pile else None)]
    longest = []
    chain = chains[-1] if chains else None
    while chain:
        match, chain = chain
        longest.append(match)
    return longest[::-1]
