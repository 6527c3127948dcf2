"""Align the lines of two documents using patience diff."""

from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence


class LineFingerprints:
    """The hash, line number and long-line flag of each non-blank line in a document."""

    def __init__(self, hashes: list[int], line_numbers: list[int], is_long: list[bool]):
        self.hashes = hashes
        self.numbers = line_numbers
        self.is_long = is_long
        self.places = defaultdict(list)
        for pos, line_hash in enumerate(hashes):
            self.places[line_hash].append(pos)
        self._runs = {}

    def places_of(self, line_hashes: set[int]) -> list[int]:
        return sorted(
            pos for line_hash in line_hashes for pos in self.places[line_hash]
        )

    def first_place_of(self, run: list[int]) -> int:
        """Return the first position of ``run``. Runs are lazily indexed by first line and size."""
        first_hash, size = key = run[0], len(run)
        if size == 1:
            return self.places[first_hash][0]
        if key not in self._runs:
            positions = reversed(self.places[first_hash])
            self._runs[key] = {
                tuple(self.hashes[pos : pos + size]): pos for pos in positions
            }
        return self._runs[key][tuple(run)]


def iter_common_blocks(
    later: LineFingerprints,
    earlier: LineFingerprints,
    runs: Iterable[Sequence[int]] = (),
) -> Iterator[tuple[int, int, int]]:
    """Yield each common block's first and last line number in ``later`` and first in ``earlier``.

    A block's lines are consecutive in both documents. Each block is extended from a seed: a long
    line or one of ``runs``, which occur in both documents and are given as (position in ``later``,
    size). Only shared lines are diffed, so the cost of aligning a short document with a long one
    depends on the short one. A seed that the diff leaves unmatched, because it was moved or
    repeated, starts its own block.
    """
    shared_hashes = later.places.keys() & earlier.places.keys()
    later_positions = later.places_of(shared_hashes)
    earlier_positions = earlier.places_of(shared_hashes)
    pairs = patience_diff(
        [later.hashes[i] for i in later_positions],
        [earlier.hashes[j] for j in earlier_positions],
    )
    alignment = {later_positions[i]: earlier_positions[j] for i, j in pairs}

    def matches(pos: int, offset: int) -> bool:
        if pos >= len(later.hashes) or not 0 <= pos + offset < len(earlier.hashes):
            return False
        return later.hashes[pos] == earlier.hashes[pos + offset]

    long_lines = ((pos, 1) for pos in later_positions if later.is_long[pos])
    prev_end = 0
    for start, size in sorted([*long_lines, *map(tuple, runs)]):
        end = start + size
        if end <= prev_end:
            continue
        offset = alignment.get(start, -1) - start
        if not all(matches(pos, offset) for pos in range(start, end)):
            offset = earlier.first_place_of(later.hashes[start:end]) - start
        first = last = end - 1
        while first > prev_end and matches(first - 1, offset):
            first -= 1
        while matches(last + 1, offset):
            last += 1
        prev_end = last + 1
        yield later.numbers[first], later.numbers[last], earlier.numbers[first + offset]


def patience_diff(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs of matching items, in increasing order on both sides.

    The anchors are the longest increasing subsequence of the items that occur once on each side.
    Ranges between anchors are aligned the same way, after matching their common prefix and suffix.
    """
    matched = []
    pending_ranges = [(0, len(left), 0, len(right))]
    while pending_ranges:
        i, left_end, j, right_end = pending_ranges.pop()
        while i < left_end and j < right_end and left[i] == right[j]:
            matched.append((i, j))
            i, j = i + 1, j + 1
        while (
            i < left_end
            and j < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matched.append((left_end, right_end))
        unique_left, unique_right = _index_unique_items(
            left, i, left_end
        ), _index_unique_items(right, j, right_end)
        anchors = _longest_increasing_subsequence(
            [
                (pos, unique_right[item])
                for item, pos in unique_left.items()
                if item in unique_right
            ]
        )
        matched += anchors
        for next_i, next_j in [*anchors, (left_end, right_end)] if anchors else []:
            if i < next_i and j < next_j:
                pending_ranges.append((i, next_i, j, next_j))
            i, j = next_i + 1, next_j + 1
    return sorted(matched)


def _index_unique_items(
    items: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, int]:
    counts = Counter(items[start:end])
    return {items[pos]: pos for pos in range(start, end) if counts[items[pos]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, chains = [], []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        chains[pile : pile + 1] = [(pair, chains[pile - 1] if pile else None)]
    longest, node = [], chains[-1] if chains else None
    while node:
        pair, node = node
        longest.append(pair)
    return longest[::-1]
