"""DartMinHash signatures for estimating weighted Jaccard similarity.

Two signatures match in each coordinate with probability equal to the similarity of their sets.

Based on Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020). Each element has a
weight-by-rank plane in which a hash generates points ("darts") at a rate of one per unit area. A
dart hits a set if it lies below the set's weight for that element. Each dart is assigned to one
coordinate, and the signature keeps the minimum-rank hit per coordinate.

The weight axis is split into regions of doubling width, and each region into unit-area cells. Only
cells below a rank limit are visited, so the cost is roughly n + k log k for n elements and k
coordinates, compared with n * k for one hash function per coordinate.
"""

import math

import numpy as np

from chaintally.llm.batches import expand_run_lengths
from chaintally.llm.hashing import splitmix64

_COUNT_BITS = 16
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
# Lookup table of dart counts per cell, indexed by the top bits of the cell's hash.
_DARTS = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << _COUNT_BITS) + 0.5) / (1 << _COUNT_BITS)
)
_DARTS = _DARTS.astype(np.uint8)


def compute_signatures(
    set_idx: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    sets: int,
    coordinates: int,
) -> np.ndarray:
    """Return one row of ``coordinates`` dart fingerprints per set, or zeros for an empty set.

    Set ``set_idx[i]`` contains the hashed element ``elements[i]`` with weight ``weights[i]``, which
    must be positive.
    """
    total_weights = np.bincount(set_idx, weights, sets)
    element_idx, region_idx = expand_run_lengths(
        np.ceil(np.log2(1 + weights)).astype(np.int64)
    )
    set_idx = set_idx[element_idx]
    seeds = splitmix64(elements[element_idx], region_idx)
    widths = np.exp2(region_idx)
    coverage = (weights[element_idx] - (widths - 1)) / widths

    fingerprints = np.zeros(sets * coordinates, np.uint64)
    min_ranks = np.full(sets * coordinates, np.inf)
    expected_hits = coordinates * (math.log(coordinates) + 2)
    while len(set_idx):
        cell_counts = np.ceil(expected_hits / total_weights[set_idx] * widths).astype(
            np.int64
        )
        dart_regions, darts, heights = _throw_darts(seeds, cell_counts, coverage)
        ranks = heights / widths[dart_regions]
        # Regions overshoot the rank limit by different amounts, so hits above it are not comparable.
        within_limit = ranks * total_weights[set_idx[dart_regions]] <= expected_hits
        dart_regions = dart_regions[within_limit]
        darts = darts[within_limit]
        ranks = ranks[within_limit]
        coordinate_idx = (darts & 0xFFFF).astype(np.int64) * coordinates >> 16
        slots = set_idx[dart_regions] * coordinates + coordinate_idx
        np.minimum.at(min_ranks, slots, ranks)
        is_min_rank = ranks == min_ranks[slots]
        fingerprints[slots[is_min_rank]] = darts[is_min_rank]
        # Retry sets that still have an empty coordinate (about 1 in 8) with double the rank limit.
        needs_retry = (
            np.isinf(min_ranks).reshape(sets, coordinates).any(axis=1)[set_idx]
        )
        set_idx = set_idx[needs_retry]
        seeds = seeds[needs_retry]
        widths = widths[needs_retry]
        coverage = coverage[needs_retry]
        expected_hits *= 2
    return fingerprints.reshape(sets, coordinates)


def _throw_darts(
    seeds: np.ndarray, cell_counts: np.ndarray, coverage: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate darts in the first ``cell_counts`` cells of each region and keep the hits.

    A dart hits if it falls within the ``coverage`` fraction of the region's width. Returns each
    hit's region, hash, and height in cells. The top 28 bits of the hash give the dart's rank offset
    in its cell, the next 20 its weight offset, and the low 16 its signature coordinate.
    """
    region_idx, cell_idx = expand_run_lengths(cell_counts)
    cell_seeds = splitmix64(seeds[region_idx], cell_idx)
    dart_cells, dart_idx = expand_run_lengths(
        _DARTS.take(cell_seeds >> (64 - _COUNT_BITS))
    )
    darts = splitmix64(cell_seeds[dart_cells], dart_idx)
    is_hit = (darts >> 16 & 0xFFFFF) * 2.0**-20 < coverage[region_idx[dart_cells]]
    dart_cells = dart_cells[is_hit]
    darts = darts[is_hit]
    return (
        region_idx[dart_cells],
        darts,
        cell_idx[dart_cells] + (darts >> 36) * 2.0**-28,
    )
