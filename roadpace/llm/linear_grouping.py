"""Compute a bin-packing plan from a length histogram using linear grouping.

Based on Fernandez de la Vega and Lueker, "Bin packing can be solved within 1 + e in linear time"
(1981). Bins with identical contents are stored as one *pattern* with a count, so time and memory
depend on the bin capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterator, Mapping

import numpy as np

# (item lengths in a bin, number of bins with exactly those lengths)
PackingPattern = tuple[tuple[int, ...], int]
# [length, remaining item count] entries in descending order of length.
_ItemQueue = deque[list[int]]

_EPSILON = 1e-9
_PIVOTS_PER_SIZE = 100


def plan_packing(
    histogram: Mapping[int, int], capacity: int, groups: int, small_item_ratio: float
) -> list[PackingPattern]:
    """Return packing patterns that contain every item in the histogram exactly once.

    Args:
        histogram: Item count for each length from 1 to ``capacity``.
        groups: Number of equal-cardinality groups used to round up the sizes of large items.
            Rounding adds at most as many bins as there are items in one group.
        small_item_ratio: Items up to this fraction of the capacity are considered small and are
            only used to fill gaps.
    """
    small_threshold = small_item_ratio * capacity
    large_items = {
        length: count
        for length, count in histogram.items()
        if small_threshold < length < capacity
    }
    queues_by_size = _group_by_rounded_size(large_items, groups)
    sizes = np.array(list(queues_by_size), np.int64)
    demands = np.array(
        [sum(count for _, count in queue) for queue in queues_by_size.values()], float
    )

    patterns = []
    for configuration, count in _solve_configuration_lp(sizes, demands, capacity):
        slot_queues = [
            queues_by_size[size] for size in np.repeat(sizes, configuration).tolist()
        ]
        patterns += _fill_slots(slot_queues, count)

    remaining_items = [
        (length, count)
        for length, count in histogram.items()
        if length not in large_items
    ]
    remaining_items += [
        (length, count) for queue in queues_by_size.values() for length, count in queue
    ]
    return _pack_best_fit(patterns, sorted(remaining_items, reverse=True), capacity)


def _take_longest_items(queue: _ItemQueue, limit: int) -> Iterator[tuple[int, int]]:
    """Dequeue up to ``limit`` of the longest items, yielding ``(length, count)`` pairs."""
    while limit and queue:
        length = queue[0][0]
        num_taken = min(limit, queue[0][1])
        limit -= num_taken
        queue[0][1] -= num_taken
        if not queue[0][1]:
            queue.popleft()
        yield length, num_taken


def _group_by_rounded_size(
    histogram: Mapping[int, int], groups: int
) -> dict[int, _ItemQueue]:
    """Return item queues keyed by rounded size, which is the maximum length in each group."""
    remaining = deque(
        [length, histogram[length]] for length in sorted(histogram, reverse=True)
    )
    cardinality = -(-sum(histogram.values()) // groups)
    queues_by_size: dict[int, _ItemQueue] = {}
    while remaining:
        queue = queues_by_size.setdefault(remaining[0][0], deque())
        queue.extend(map(list, _take_longest_items(remaining, cardinality)))
    return queues_by_size


def _solve_configuration_lp(
    sizes: np.ndarray, demands: np.ndarray, capacity: int
) -> Iterator[tuple[np.ndarray, int]]:
    """Solve the configuration LP using simplex with column generation and round the result down.

    A configuration gives the number of items of each size in one bin. Every basis satisfies the
    demands, so reaching the pivot limit may use extra bins but never drops an item.
    """
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / np.diag(basis))
    # Perturb the demands slightly to prevent cycling among degenerate bases.
    bin_counts = basis_inverse @ (
        demands + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    )
    candidates = np.zeros((1, len(sizes)))
    for _ in range(_PIVOTS_PER_SIZE * len(sizes)):
        dual_prices = basis_inverse.sum(axis=0)
        if (candidates @ dual_prices).max() <= 1 + _EPSILON:
            candidates = _solve_pricing_knapsack(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        if candidate_values.max() <= 1 + _EPSILON:
            break
        entering = candidates[candidate_values.argmax()]
        direction = basis_inverse @ entering
        eligible_rows = np.flatnonzero(direction > _EPSILON)
        leaving = eligible_rows[
            np.argmin(bin_counts[eligible_rows] / direction[eligible_rows])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        step_size = bin_counts[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts -= direction * step_size
        basis_inverse[leaving], bin_counts[leaving], basis[leaving] = (
            pivot_row,
            step_size,
            entering,
        )
    return (
        (configuration, int(count))
        for configuration, count in zip(basis, bin_counts + 1e-3)
        if count >= 1
    )


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value configuration containing each size, using an unbounded knapsack DP."""
    best_values = np.zeros(capacity + 1)
    configurations = np.zeros((capacity + 1, len(sizes)))
    for subcapacity in range(sizes.min(), capacity + 1 - sizes.min()):
        values = np.where(
            sizes <= subcapacity, best_values[subcapacity - sizes] + dual_prices, 0
        )
        best_index = values.argmax()
        if values[best_index] > 0:
            best_values[subcapacity], configurations[subcapacity] = (
                values[best_index],
                configurations[subcapacity - sizes[best_index]],
            )
            configurations[subcapacity, best_index] += 1
    return configurations[capacity - sizes] + np.eye(len(sizes))


def _fill_slots(slot_queues: list[_ItemQueue], total_bins: int) -> list[PackingPattern]:
    """Fill each slot of ``total_bins`` bins from its item queue, stopping if the queue is empty."""
    patterns: list[PackingPattern] = [((), total_bins)]
    for queue in slot_queues:
        next_patterns = []
        for lengths, num_bins in patterns:
            for length, num_taken in _take_longest_items(queue, num_bins):
                next_patterns.append(((*lengths, length), num_taken))
                num_bins -= num_taken
            if num_bins:
                next_patterns.append((lengths, num_bins))
        patterns = next_patterns
    return [pattern for pattern in patterns if pattern[0]]


def _pack_best_fit(
    patterns: list[PackingPattern], items: list[tuple[int, int]], capacity: int
) -> list[PackingPattern]:
    """Assign each item to the fullest bin that fits it, opening a new bin if none does."""
    by_free_space = sorted(
        (capacity - sum(lengths), lengths, num_bins) for lengths, num_bins in patterns
    )
    for length, count in items:
        while count:
            index = bisect_left(by_free_space, (length,))
            free_space, lengths, num_bins = (
                by_free_space.pop(index)
                if by_free_space[index:]
                else (capacity, (), count)
            )
            # The selected bin remains the best fit until no more items of this length fit in it.
            items_per_bin = min(free_space // length, count)
            num_filled = min(num_bins, count // items_per_bin)
            count -= num_filled * items_per_bin
            insort(
                by_free_space,
                (
                    free_space - items_per_bin * length,
                    lengths + (length,) * items_per_bin,
                    num_filled,
                ),
            )
            if lengths and num_bins > num_filled:
                insort(by_free_space, (free_space, lengths, num_bins - num_filled))
    return [(lengths, num_bins) for _, lengths, num_bins in by_free_space]
