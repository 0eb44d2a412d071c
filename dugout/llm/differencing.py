"""Multiway number partitioning by the differencing method of Karmarkar and Karp (1982)."""

import math
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

Subset = tuple[int, list[int]]

_CLOSE_FRACTION_PER_ROUND = 0.2


def balanced_partition(sizes: Sequence[int], num_subsets: int) -> list[Subset]:
    """Split positive sizes into at most ``num_subsets`` balanced subsets, as (sum, indices) pairs.

    Each size starts as its own partial partition, with all other subsets empty. The two partitions
    with the largest imbalance are merged, pairing largest subset with smallest, until one remains.
    Only non-empty subsets are stored, in a heap, so a merge's cost depends on its smaller side.
    """
    partitions = [
        (-size, index, size, [(size, [index])]) for index, size in enumerate(sizes)
    ]
    heapify(partitions)
    while len(partitions) > 1:
        pair = sorted(
            [heappop(partitions), heappop(partitions)],
            key=lambda partition: len(partition[3]),
        )
        (_, _, other_max_sum, other_subsets), (_, tie_break, max_sum, subsets) = pair
        # Each side's largest subsets pair with empty ones; the rest pair up in opposite order.
        other_subsets.sort()
        num_merges = max(0, len(subsets) + len(other_subsets) - num_subsets)
        smallest = [heappop(subsets) for _ in range(num_merges)]
        merged = [
            (a + b, p + q) for (a, p), (b, q) in zip(reversed(smallest), other_subsets)
        ]
        for subset in merged + other_subsets[num_merges:]:
            heappush(subsets, subset)
        max_sum = max(max_sum, other_max_sum, *(total for total, _ in merged))
        imbalance = max_sum - (subsets[0][0] if len(subsets) == num_subsets else 0)
        heappush(partitions, (-imbalance, tie_break, max_sum, subsets))
    return sorted(partitions[0][3], reverse=True) if partitions else []


def pack_windows(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bin-pack sizes using the differencing heuristic and return the indices in each window.

    Start with the minimum number of windows that could hold the total, and add more whenever too
    many exceed the capacity. Once enough fit, close the fullest of those and repartition the
    remaining sizes. This wastes half as much space as adding windows until all of them fit at
    once.
    """
    if not all(0 < size <= capacity for size in sizes):
        raise ValueError("every size must be positive and fit a window")
    closed, pending, extra_windows = [], list(range(len(sizes))), 0
    while pending:
        pending_sizes = [sizes[index] for index in pending]
        windows = balanced_partition(
            pending_sizes, math.ceil(sum(pending_sizes) / capacity) + extra_windows
        )
        valid_windows = [members for total, members in windows if total <= capacity]
        all_fit = len(valid_windows) == len(windows)
        num_to_close = (
            len(windows)
            if all_fit
            else math.ceil(len(windows) * _CLOSE_FRACTION_PER_ROUND)
        )
        if len(valid_windows) < num_to_close:
            extra_windows += 1 + extra_windows // 2
            continue
        to_close = [
            [pending[member] for member in members]
            for members in valid_windows[:num_to_close]
        ]
        closed += to_close
        pending, extra_windows = sorted(set(pending).difference(*to_close)), 0
    return closed
