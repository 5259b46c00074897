"""Subset-sum solver that selects how many documents of each length are needed to fill a budget."""

import numpy as np

# The portion of the budget reserved for dynamic programming grows from INITIAL_RESERVE until the fit is exact
# or it reaches MAX_RESERVE.
INITIAL_RESERVE = 1 << 12
MAX_RESERVE = 1 << 22


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each length to select to fill ``budget``.

    ``lengths`` must be positive and ascending, and ``counts`` holds the number of documents available per length.
    Most of a large budget is allocated proportionally to preserve the length distribution. A bounded knapsack
    then fills the remainder exactly if possible, or else as closely as possible, with ties going under budget.
    """
    reserve = INITIAL_RESERVE
    while True:
        allocation = _allocate_proportionally(lengths, counts, max(budget - reserve, 0))
        allocation += _solve_bounded_knapsack(
            lengths, counts - allocation, budget - int(allocation @ lengths), seed
        )
        if allocation @ lengths == budget or reserve >= min(budget, MAX_RESERVE):
            return allocation
        reserve *= 4


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Allocate up to ``budget`` proportionally across lengths, carrying rounding remainders to shorter lengths."""
    allocation = np.zeros_like(counts)
    total_length = int(lengths @ counts)
    cumulative_length = 0
    allocated_length = 0
    for i in reversed(range(len(lengths))):
        length, count = int(lengths[i]), int(counts[i])
        cumulative_length += length * count
        allocation[i] = min(
            count,
            (budget * cumulative_length // total_length - allocated_length) // length,
        )
        allocated_length += length * int(allocation[i])
    return allocation


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, target: int, seed: int
) -> np.ndarray:
    """Solve the bounded knapsack by binary splitting of each count into bundles of 1, 2, 4, ... documents."""
    max_sum = target + min(target, int(lengths.max(initial=0)))
    reachable = np.zeros(max_sum + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros(max_sum + 1, np.int32)
    bundles = []
    for i in np.random.default_rng(seed).permutation(len(lengths)):
        remaining_count = min(counts[i], max_sum // lengths[i])
        bundle_size = 1
        while remaining_count and not reachable[target]:
            bundle_size = min(bundle_size, remaining_count)
            weight = bundle_size * lengths[i]
            new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
            reachable[new_sums], last_bundle[new_sums] = True, len(bundles)
            bundles.append((i, bundle_size))
            remaining_count = remaining_count - bundle_size
            bundle_size = 2 * bundle_size

    sums = np.flatnonzero(reachable)
    remaining_sum = sums[np.abs(sums - target).argmin()]
    allocation = np.zeros_like(counts)
    while remaining_sum:
        i, bundle_size = bundles[last_bundle[remaining_sum]]
        allocation[i] += bundle_size
        remaining_sum -= bundle_size * lengths[i]
    return allocation
