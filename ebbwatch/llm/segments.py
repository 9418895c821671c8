"""Find all maximal scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The inclusive index range from `first` to `last`, and its total score."""

    first: int
    last: int
    score: float


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Stack index of the nearest candidate to the left with a lower `total_before`, or -1 if none.
    lower: int


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], default_score: float
) -> list[Segment]:
    """Return the top-scoring segment and, recursively, those to either side, in position order.

    Args:
        positive_scores: The (position, score) of each element scoring above 0, sorted by position.
        default_score: The negative score of every other element.
    """
    stack: list[_Candidate] = []
    total, prev_position = 0.0, -1
    for position, score in positive_scores:
        first = position
        total_before = total + default_score * (position - prev_position - 1)
        total = total_before + score
        prev_position = position
        lower_idx = len(stack) - 1
        while True:
            while lower_idx >= 0 and stack[lower_idx].total_before >= total_before:
                lower_idx = stack[lower_idx].lower
            if lower_idx < 0 or stack[lower_idx].total_after >= total:
                break
            to_merge = stack[lower_idx]
            del stack[lower_idx:]
            first = to_merge.first
            total_before = to_merge.total_before
            lower_idx = to_merge.lower
        stack.append(_Candidate(first, position, total_before, total, lower_idx))
    return [
        Segment(seg.first, seg.last, seg.total_after - seg.total_before)
        for seg in stack
    ]
