"""Bin packing with the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

The plan is built from a histogram of chunk lengths. Plan size and running time depend only on the
bin capacity (the context window), not on the number of chunks.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class SlotRange(NamedTuple):
    """Placement of ``count`` chunks of the same ``length``, starting at rank ``first_rank``.

    Positions are global offsets across all bins. Chunks are placed in contiguous groups of
    ``per_stride``. The first group starts at ``position`` and each later one ``stride`` further on.
    """

    length: int
    first_rank: int
    count: int
    position: int
    per_stride: int
    stride: int


def plan_slots(
    histogram: Mapping[int, int], capacity: int, max_slack: int
) -> list[SlotRange]:
    """Assign slots to all chunks, given a histogram of their lengths (1 to ``capacity``).

    Chunks whose best bin would leave more than ``max_slack`` unused are concatenated at the end, to
    be split at bin boundaries. As a result, only the last bin can exceed ``max_slack``.
    """
    slots, placed, position = [], Counter(), 0
    for pattern, repeats in _generate_packing_patterns(histogram, capacity):
        if capacity - sum(length * n for length, n in pattern.items()) <= max_slack:
            offset = position
            for length, n in pattern.items():
                slots.append(
                    SlotRange(length, placed[length], n * repeats, offset, n, capacity)
                )
                placed[length] += n * repeats
                offset += length * n
            position += capacity * repeats
    for length, count in sorted((Counter(histogram) - placed).items()):
        slots.append(SlotRange(length, placed[length], count, position, 1, length))
        position += length * count
    return slots


def closest_subset_sum(
    length_counts: Iterator[tuple[int, int]], target: int
) -> Counter[int]:
    """Select from (length, count) pairs the multiset with the largest sum not exceeding ``target``.

    Uses a bitset in which bit s is set if the sum s is reachable. Counts are split into groups of
    1, 2, 4, ... (binary splitting), which can combine to form any count. The search stops at the
    first exact match, so earlier lengths are preferred.
    """
    reachable = 1
    sum_mask = (2 << target) - 1
    steps = []
    for length, count in length_counts:
        remaining_count = min(count, target // length)
        group_size = 1
        while remaining_count:
            steps.append((reachable, length, group_size))
            reachable |= reachable << length * group_size & sum_mask
            remaining_count -= group_size
            group_size = min(2 * group_size, remaining_count)
        if reachable >> target:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for reachable_before, length, group_size in reversed(steps):
        if not reachable_before >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _generate_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Repeatedly yield the fullest bin holding the longest remaining chunk and its repeat count."""
    remaining = +Counter(histogram)
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        slack = capacity - longest
        candidates = reversed(lengths[: bisect_right(lengths, slack)])
        pattern = closest_subset_sum(
            ((n, remaining[n] - (n == longest)) for n in candidates), slack
        )
        pattern[longest] += 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, repeats
