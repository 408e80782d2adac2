"""Plan bin packing from a histogram of piece lengths: dominance reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so both steps operate on groups of identical sequences. Time and
memory depend only on the capacity, and the plan is the same as if each piece were placed individually.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from itertools import islice
from operator import itemgetter
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """A sequence layout, given as ``runs`` of (length, copies), and the number of ``sequences`` that use it."""

    runs: tuple[tuple[int, int], ...]
    sequences: int


class _UnplacedPieces:
    """Counts, by length, of the pieces not yet assigned to a sequence."""

    def __init__(self, histogram: Mapping[int, int]) -> None:
        self.counts = dict(histogram)
        self.lengths = sorted(histogram)

    def add(self, length: int, count: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += count
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, free_space: int, besides: int = 0) -> int:
        """Return the longest length that fits in ``free_space``, or 0, excluding one piece of length ``besides``."""
        end = bisect_right(self.lengths, free_space)
        candidates = reversed(self.lengths[max(end - 2, 0) : end])
        return next(
            (
                length
                for length in candidates
                if self.counts[length] > (length == besides)
            ),
            0,
        )

    def three_fit(self, free_space: int) -> bool:
        shortest = list(
            islice(
                (length for length in self.lengths for _ in range(self.counts[length])),
                3,
            )
        )
        return len(shortest) == 3 and sum(shortest) <= free_space


def _find_dominant_completion(
    unplaced: _UnplacedPieces, free_space: int
) -> list[int] | None:
    """Return up to two pieces that dominate every other way to fill ``free_space``, or ``None`` if none provably do.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct piece of A.
    Swapping B for A then never makes a packing worse (Martello and Toth, 1990).
    """
    first = unplaced.longest(free_space)
    if first in (0, free_space):
        return [first] if first else []
    if unplaced.three_fit(free_space):
        return None
    second = unplaced.longest(free_space - first, besides=first)
    for shorter in unplaced.lengths[
        bisect_right(unplaced.lengths, second) : bisect_right(
            unplaced.lengths, free_space // 2
        )
    ]:
        longer = unplaced.longest(free_space - shorter, besides=shorter)
        if longer >= shorter and shorter + longer > first:
            return None
    return [first, second] if second else [first]


def _extract_dominant_pattern(
    unplaced: _UnplacedPieces, length: int, capacity: int
) -> PackingPattern | None:
    """Extract a dominant set containing ``length`` as many times as possible; removing pieces preserves dominance."""
    unplaced.add(length, -1)
    completion = _find_dominant_completion(unplaced, capacity - length)
    unplaced.add(length, 1)
    if completion is None:
        return None
    piece_lengths = [length, *completion]
    runs = tuple(
        (piece_length, piece_lengths.count(piece_length))
        for piece_length in sorted(set(piece_lengths), reverse=True)
    )
    num_sequences = min(
        unplaced.counts[piece_length] // copies for piece_length, copies in runs
    )
    for piece_length, copies in runs:
        unplaced.add(piece_length, -copies * num_sequences)
    return PackingPattern(runs, num_sequences)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return patterns of up to three pieces that belong to some optimal packing, and the remaining histogram."""
    unplaced = _UnplacedPieces(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for length in unplaced.lengths[::-1]:
            while unplaced.counts[length] and (
                pattern := _extract_dominant_pattern(unplaced, length, capacity)
            ):
                fixed_patterns.append(pattern)
                changed = True
    return fixed_patterns, {
        length: unplaced.counts[length] for length in unplaced.lengths
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence with enough free space."""
    by_free_space = itemgetter(0)
    bin_groups = [(capacity, PackingPattern((), sum(histogram.values())))]
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, pattern = bin_groups.pop(
                bisect_left(bin_groups, length, key=by_free_space)
            )
            copies = min(free_space // length, count)
            num_sequences = min(pattern.sequences, count // copies)
            insort(
                bin_groups,
                (
                    free_space - copies * length,
                    PackingPattern((*pattern.runs, (length, copies)), num_sequences),
                ),
                key=by_free_space,
            )
            if num_sequences < pattern.sequences:
                insort(
                    bin_groups,
                    (
                        free_space,
                        PackingPattern(pattern.runs, pattern.sequences - num_sequences),
                    ),
                    key=by_free_space,
                )
            count -= copies * num_sequences
    return [pattern for _, pattern in bin_groups if pattern.runs]


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan packing patterns for ``histogram``, which maps piece lengths from 1 to ``capacity`` to their counts."""
    fixed_patterns, remainder = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remainder, capacity)
