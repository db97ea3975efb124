"""Solve the cutting-stock problem for a histogram of item sizes using column generation.

A pattern specifies how many items of each size go into one bin. The linear program minimizes the
number of bins while meeting the demand for each size. Its columns are never enumerated: the simplex
method solves a knapsack subproblem to find the best patterns at the current dual prices. Runtime
depends on the number of distinct sizes, not on the number of items.
"""

import math
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

_EPSILON = 1e-9


class Pattern(NamedTuple):
    """A packing pattern used for ``bins`` bins, each holding ``items[size]`` items per size."""

    items: dict[int, int]
    bins: int

    @property
    def filled(self) -> int:
        return sum(size * count for size, count in self.items.items())


def plan_cuts(
    plan: list[Pattern], capacity: int, max_waste: float
) -> dict[int, list[int]]:
    """Map each item size that should be split to the sizes of its parts.

    Items are only split if ``plan`` uses more bins than ``max_waste`` allows, rounded up to a whole
    bin. Halves, quarters and so on of a bin always pack well, so items in underfilled patterns are
    split into successively smaller chunks of those sizes until the plan meets the limit.
    """
    histogram = Counter()
    for items, bins in plan:
        histogram.update({size: count * bins for size, count in items.items()})
    max_bins = math.ceil(
        sum(p.filled * p.bins for p in plan) / (capacity * (1 - max_waste))
    )
    parts_by_size, chunk_size = {size: [size] for size in histogram}, capacity
    while chunk_size > 1 and sum(pattern.bins for pattern in plan) > max_bins:
        chunk_size //= 2
        underfilled_sizes = {
            size
            for p in plan
            if p.filled < capacity * (1 - max_waste)
            for size in p.items
        }
        if to_split := [
            parts
            for parts in parts_by_size.values()
            if parts[-1] > chunk_size and parts[-1] in underfilled_sizes
        ]:
            for parts in to_split:
                n_chunks, remainder = divmod(parts.pop() - 1, chunk_size)
                parts.extend([chunk_size] * n_chunks + [remainder + 1])
            demand = Counter()
            for size, parts in parts_by_size.items():
                for part in parts:
                    demand[part] += histogram[size]
            plan = plan_bins(demand, capacity)
    return {size: parts for size, parts in parts_by_size.items() if len(parts) > 1}


def plan_bins(
    histogram: Mapping[int, int], capacity: int, gap: float = 1e-6
) -> list[Pattern]:
    """Return patterns that pack exactly the items in ``histogram``, which maps sizes to counts.

    The solution of the LP relaxation is first rounded down. Patterns whose bin count rounds up then
    get one more bin, largest fractional part first, if enough items remain. Any remaining items are
    packed with best-fit decreasing.
    """
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    remaining_demand = np.array([histogram[size] for size in sizes])
    columns, solution = solve_relaxation(sizes, remaining_demand, capacity, gap)
    bin_counts = np.zeros(len(columns), np.int64)
    rounding_order = np.argsort(np.floor(solution) - solution, kind="stable")
    for target_counts in (np.floor(solution), np.round(solution)):
        for column in rounding_order:
            in_pattern = columns[column] > 0
            max_extra_bins = (
                remaining_demand[in_pattern] // columns[column, in_pattern]
            ).min()
            extra_bins = max(
                0, min(int(target_counts[column]) - bin_counts[column], max_extra_bins)
            )
            bin_counts[column] += extra_bins
            remaining_demand = remaining_demand - extra_bins * columns[column]
    patterns = [
        Pattern(
            dict(zip(sizes[column > 0].tolist(), column[column > 0].tolist())), count
        )
        for column, count in zip(columns, bin_counts.tolist())
        if count
    ]
    return patterns + _pack_best_fit(
        np.repeat(sizes, remaining_demand)[::-1].tolist(), capacity
    )


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation to within the relative optimality ``gap``.

    Returns the patterns, one per row, and their fractional bin counts.
    """
    # Perturb the demand to break ties in the ratio test, so the simplex method cannot cycle.
    demand = demand + np.random.default_rng(0).uniform(1e-5, 1e-4, len(sizes))
    columns = _build_greedy_basis(sizes, demand, capacity)
    basis_inverse = np.linalg.inv(columns.T)
    solution = np.maximum(basis_inverse @ demand, 0)
    lower_bound = sizes @ demand / capacity
    while solution.sum() > lower_bound * (1 + gap):
        dual_prices = basis_inverse.sum(axis=0)
        candidates = find_best_patterns(sizes, dual_prices, capacity)
        candidate_values = candidates @ dual_prices
        if candidate_values.max() <= 1 + gap:
            break
        lower_bound = max(lower_bound, dual_prices @ demand / candidate_values.max())
        # Reuse one knapsack solve for several pivots, until the best reduced cost has shrunk to a
        # quarter of its initial magnitude.
        pivot_threshold = 1 + (candidate_values.max() - 1) / 4
        while candidate_values.max() > pivot_threshold:
            entering = candidates[candidate_values.argmax()]
            leaving = _pivot(basis_inverse, solution, entering)
            columns[leaving] = entering
            dual_prices -= (candidate_values.max() - 1) * basis_inverse[leaving]
            candidate_values = candidates @ dual_prices
    return columns, solution


def find_best_patterns(
    sizes: np.ndarray, dual_prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve an unbounded knapsack to find the highest-value pattern containing each size."""
    best_values = np.zeros(capacity + 1)
    best_patterns = np.zeros((capacity + 1, len(sizes)))
    n_feasible = np.searchsorted(sizes, np.arange(capacity + 1), side="right")
    for subcapacity in range(sizes[0], capacity + 1):
        candidate_values = (
            dual_prices[: n_feasible[subcapacity]]
            + best_values[subcapacity - sizes[: n_feasible[subcapacity]]]
        )
        item = candidate_values.argmax()
        if candidate_values[item] > 0:
            best_values[subcapacity] = candidate_values[item]
            best_patterns[subcapacity] = best_patterns[subcapacity - sizes[item]]
            best_patterns[subcapacity, item] += 1
    return best_patterns[capacity - sizes] + np.eye(len(sizes))


def _build_greedy_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build the initial simplex basis greedily.

    Each pattern takes the largest remaining items and is used until one of its sizes is exhausted.
    """
    columns = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining_demand = demand.copy()
    is_active = np.ones(len(sizes), bool)
    for column in columns:
        free_capacity = capacity
        while (feasible := np.flatnonzero(is_active & (sizes <= free_capacity))).size:
            column[feasible[-1]], free_capacity = divmod(
                free_capacity, sizes[feasible[-1]]
            )
        size_idx = np.flatnonzero(column)
        bins_needed = remaining_demand[size_idx] / column[size_idx]
        remaining_demand -= bins_needed.min() * column
        is_active[size_idx[bins_needed.argmin()]] = False
    return columns


def _pivot(
    basis_inverse: np.ndarray, solution: np.ndarray, entering: np.ndarray
) -> int:
    """Pivot ``entering`` into the basis and return the index of the leaving column.

    Updates ``basis_inverse`` and ``solution`` in place.
    """
    size_idx = np.flatnonzero(entering)
    direction = basis_inverse[:, size_idx] @ entering[size_idx]
    eligible_rows = np.flatnonzero(direction > 1e-7)
    leaving = eligible_rows[
        (solution[eligible_rows] / direction[eligible_rows]).argmin()
    ]
    pivot_row = basis_inverse[leaving] / direction[leaving]
    step = solution[leaving] / direction[leaving]
    affected_rows = np.flatnonzero(np.abs(direction) > _EPSILON)
    basis_inverse[affected_rows] -= np.outer(direction[affected_rows], pivot_row)
    solution[affected_rows] = np.maximum(
        solution[affected_rows] - direction[affected_rows] * step, 0
    )
    basis_inverse[leaving], solution[leaving] = pivot_row, step
    return leaving


def _pack_best_fit(descending_sizes: list[int], capacity: int) -> list[Pattern]:
    free_capacity = np.full(len(descending_sizes), capacity)
    bins = [Counter() for _ in descending_sizes]
    for size in descending_sizes:
        best_bin = np.where(free_capacity >= size, free_capacity, capacity + 1).argmin()
        free_capacity[best_bin] -= size
        bins[best_bin][size] += 1
    return [Pattern(dict(items), 1) for items in bins if items]
