"""Cutting-stock solver for a histogram of item sizes, using column generation (Gilmore and Gomory, 1961).

A pattern specifies how many items of each size go into one bin. The linear program (LP) minimizes the number of
bins subject to meeting the demand. Columns are never enumerated: a knapsack subproblem over the dual prices finds
the next improving column. Runtime depends only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

_TOLERANCE = 1e-9

CuttingPattern = tuple[int, ...]


def plan_bins(demand: np.ndarray, gap: float = 1e-4) -> Counter[CuttingPattern]:
    """Return the number of bins per pattern (a descending tuple of sizes) that packs every item exactly once.

    `demand[size - 1]` is the number of items of each size, and `len(demand)` is the bin capacity. The LP is solved
    to within the relative optimality gap `gap` and rounded down; the remaining items are packed greedily.
    """
    remaining_demand = demand.astype(np.int64)
    plan: Counter[CuttingPattern] = Counter()

    def allocate_bins(counts: np.ndarray, max_bins: int) -> None:
        size_indices = np.flatnonzero(counts)
        if (
            n_bins := min(
                max_bins,
                int((remaining_demand[size_indices] // counts[size_indices]).min()),
            )
        ) > 0:
            plan[
                tuple(np.repeat(size_indices + 1, counts[size_indices])[::-1].tolist())
            ] += n_bins
            remaining_demand[size_indices] -= n_bins * counts[size_indices]

    for counts, n_bins in zip(*solve_lp_relaxation(demand, gap), strict=True):
        allocate_bins(counts, int(n_bins + 1e-6))
    while remaining_demand.any():
        allocate_bins(_find_fullest_bin(remaining_demand), int(remaining_demand.sum()))
    return plan


def solve_lp_relaxation(
    demand: np.ndarray, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the patterns in the final basis, as rows of counts by size, and the fractional bin count of each.

    Uses the revised simplex method over the sizes with nonzero demand, starting from a basis of single-size patterns.
    """
    capacity = len(demand)
    sizes = np.flatnonzero(demand) + 1
    basis = np.diag(capacity // sizes)
    basis_inverse = np.diag(1 / (capacity // sizes))
    # Perturb the demands to prevent cycling among degenerate bases.
    bin_counts = basis_inverse @ (demand[sizes - 1] + 1e-4 * np.sqrt(sizes))
    while len(sizes):
        pattern_value, pattern = _solve_pricing_knapsack(
            sizes, basis_inverse.sum(axis=0), capacity
        )
        if (
            pattern_value <= 1 + gap
            or bin_counts.sum() <= (1 + gap) * (demand[sizes - 1] @ sizes) / capacity
        ):
            break
        direction = basis_inverse @ pattern
        ratios = np.where(
            direction > _TOLERANCE,
            bin_counts / np.maximum(direction, _TOLERANCE),
            np.inf,
        )
        leaving = ratios.argmin()
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        bin_counts = np.maximum(bin_counts - direction * ratios[leaving], 0)
        basis_inverse[leaving], bin_counts[leaving], basis[leaving] = (
            pivot_row,
            ratios[leaving],
            pattern,
        )

    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, sizes - 1] = basis
    return patterns, np.maximum(basis_inverse @ demand[sizes - 1], 0)


def _solve_pricing_knapsack(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack problem, returning the maximum total price and the item counts that achieve it."""
    price_by_size = np.zeros(capacity + 1)
    price_by_size[sizes] = np.maximum(dual_prices, 0)
    best_value = np.zeros(capacity + 1)
    last_item_size = [0]
    for subcapacity in range(1, capacity + 1):
        candidate_values = best_value[:subcapacity] + price_by_size[subcapacity:0:-1]
        prev_capacity = candidate_values.argmax()
        best_value[subcapacity] = candidate_values[prev_capacity]
        last_item_size.append(subcapacity - prev_capacity)

    counts = np.zeros(capacity + 1, np.int64)
    subcapacity = capacity
    while subcapacity:
        counts[last_item_size[subcapacity]] += (
            price_by_size[last_item_size[subcapacity]] > 0
        )
        subcapacity -= last_item_size[subcapacity]
    return best_value[capacity], counts[sizes]


def _find_fullest_bin(remaining_demand: np.ndarray) -> np.ndarray:
    """Return counts by size for the fullest bin containing the largest remaining item, using a bitset subset sum."""
    counts = np.zeros(len(remaining_demand), np.int64)
    largest_size = int(np.flatnonzero(remaining_demand)[-1]) + 1
    counts[largest_size - 1] = 1
    free_capacity = len(remaining_demand) - largest_size
    sizes = np.arange(free_capacity, 0, -1)
    items = np.repeat(
        sizes,
        np.minimum((remaining_demand - counts)[sizes - 1], free_capacity // sizes),
    ).tolist()

    reachable_sums = [1]
    for item in items:
        reachable_sums.append(
            (reachable_sums[-1] | reachable_sums[-1] << item)
            & ((2 << free_capacity) - 1)
        )
    target_sum = reachable_sums[-1].bit_length() - 1
    for item, sums_without_item in zip(
        reversed(items), reversed(reachable_sums[:-1]), strict=True
    ):
        if not sums_without_item >> target_sum & 1:
            counts[item - 1] += 1
            target_sum -= item
    return counts
