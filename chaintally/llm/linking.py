"""Exact similarity edges between sets that share a bucket, without enumerating candidate pairs.

Each bucket's best-connected member is its leader, and buckets with the same leader are merged into
a *candidate group*. Two sets that share a bucket therefore share a group, where they are compared
once rather than once per bucket. A group that fits in one tile is compared with a matrix product,
and the task emits only a spanning forest of its edges.

A larger group is never truncated. It is hash-partitioned into tiles, with the leader replicated to
each. Only the members left unconnected to the leader are then compared, block by block, with all
the others. This is efficient for clusters of near duplicates. Very large groups, which may only
share boilerplate, are first regrouped by prefix filtering on their rarest elements, which loses no
edges.

Both sides of every join on a bucket or leader are plain tables, so adaptive query execution can
split skewed join keys.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, expr, greatest

from chaintally.llm.batches import (
    flatten_list_array,
    iter_slice_bounds,
    expand_run_lengths,
)
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import Staged, stage

# Up to this many blocks, pairwise block comparison is cheaper than regrouping the members.
LARGE_GROUP_BLOCKS = 4
# Number of most frequent elements to broadcast for prefix filtering, at 16 bytes each.
FREQUENT_ELEMENTS = 500_000
_PRODUCT_COLUMNS = 2048


@dataclass(frozen=True)
class BlockSize:
    """Target average number of sets and elements per block."""

    sets: int = 512
    elements: int = 500_000

    def needed(self) -> Column:
        """Return an aggregate for the block count of a group of sets with a ``weight`` column."""
        return ceil(greatest(count("*") / self.sets, F.sum("weight") / self.elements))


def build_candidate_groups(buckets: DataFrame, block: BlockSize) -> Staged:
    """Merge rows of ``bucket``, ``node`` and ``weight`` into candidate groups.

    Returns ``leader``, ``node``, ``weight`` and the number of ``blocks`` in the leader's group.
    Nodes that share no bucket are dropped.
    """
    shared_buckets = stage(buckets.groupBy("bucket").count().where("count > 1"))
    degree = F.sum("count").over(Window.partitionBy("node"))
    members = shared_buckets.replaced_by(
        buckets.join(shared_buckets.frame, "bucket").withColumn("reach", degree)
    )
    leaders = stage(
        members.frame.groupBy("bucket").agg(
            expr("max(struct(reach, node)).node AS leader")
        )
    )
    groups = members.replaced_by(
        members.frame.join(leaders.frame, "bucket")
        .select("leader", "node", "weight")
        .distinct()
    )
    sizes = leaders.replaced_by(
        groups.frame.groupBy("leader").agg(block.needed().alias("blocks"))
    )
    max_blocks = expr("coalesce(max(blocks), 0)")
    return groups.replaced_by(
        groups.frame.join(sizes.frame, "leader"), most_blocks=max_blocks
    )


def find_spanning_edges(
    members: Staged, sets: DataFrame, threshold: float, block: BlockSize
) -> DataFrame:
    """Return ``src``/``dst`` edges with the same connectivity as all similar pairs within groups.

    ``sets`` holds the distinct ``elements`` of each member ``node``; their count is its weight.
    Two sets are similar if their Jaccard similarity is at least ``threshold``.
    """
    members_df = members.frame
    if members.measures["most_blocks"] > LARGE_GROUP_BLOCKS:
        is_large = col("blocks") > LARGE_GROUP_BLOCKS
        large_group_sets = stage(
            sets.join(members_df.where(is_large), "node", "left_semi")
        )
        prefixes = large_group_sets.replaced_by(
            _prefix_filter_buckets(large_group_sets.frame, threshold, block)
        )
        members_df = union_by_name(
            members_df.where(~is_large),
            build_candidate_groups(prefixes.frame, block).frame,
        )

    tile_ids = "if(node = leader, sequence(0L, blocks - 1), array(pmod(xxhash64(node), blocks)))"
    tiles = members_df.selectExpr("leader", "node", f"explode({tile_ids}) AS tile")
    edges = stage(_compare_tiles(tiles, sets, threshold)).frame
    if members.measures["most_blocks"] > 1:
        unlinked_tiles = _build_unlinked_tiles(
            members_df.where("blocks > 1"), edges, block
        )
        edges = union_by_name(edges, _compare_tiles(unlinked_tiles, sets, threshold))
    return edges.select("src", "dst")


def spanning_forest(
    counts: np.ndarray, elements: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each set's root: the lowest index in its component of the similarity graph.

    ``elements`` holds the concatenated sets and ``counts`` their sizes.
    """
    intersections = _intersection_sizes(counts, elements)
    is_similar = intersections / (counts[:, None] + counts - intersections) >= threshold
    roots = np.full(len(counts), -1)
    for root in range(len(counts)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(is_similar[frontier].any(axis=0) & (roots < 0))
    return roots


def _intersection_sizes(counts: np.ndarray, elements: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only off-diagonal entries are valid."""
    order = elements.argsort()
    set_idx = np.repeat(np.arange(len(counts)), counts)[order]
    _, freqs = np.unique(elements[order], return_counts=True)
    set_idx = set_idx[np.repeat(freqs > 1, freqs)]
    freqs = freqs[freqs > 1]
    col_idx = np.repeat(np.arange(len(freqs)), freqs)
    intersections = np.zeros((len(counts), len(counts)))
    for start in range(0, len(freqs), _PRODUCT_COLUMNS):
        width = min(_PRODUCT_COLUMNS, len(freqs) - start)
        chunk = slice(*col_idx.searchsorted([start, start + width]))
        incidence = np.zeros((len(counts), width), np.float32)
        incidence[set_idx[chunk], col_idx[chunk] - start] = 1
        intersections += incidence @ incidence.T
    return intersections


def _prefix_filter_buckets(
    sets: DataFrame, threshold: float, block: BlockSize
) -> DataFrame:
    """Assign sets to buckets by prefix filtering.

    Under any global element order, two similar sets share an element in their prefixes: the first
    (1 - threshold) fraction of each set, plus one element. Frequent elements are sorted last to
    avoid creating buckets for them.
    """

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in iter_slice_bounds(
                batch["weight"].to_numpy(), block.elements, len(batch)
            ):
                yield batch[start:end]

    def count_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            elements, counts = np.unique(
                flatten_list_array(chunk["elements"])[1], return_counts=True
            )
            yield pa.record_batch({"element": elements, "holders": counts}).filter(
                counts > 1
            )

    frequent_df = (
        sets.mapInArrow(count_repeats, "element long, holders long")
        .groupBy("element")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "element")
        .limit(FREQUENT_ELEMENTS)
    )
    frequent_bc = sets.sparkSession.sparkContext.broadcast(frequent_df.toArrow())

    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_index = pd.Index(frequent_bc.value["element"].to_numpy())
        freqs = np.append(frequent_bc.value["holders"].to_numpy(), 0)
        for chunk in iter_chunks(batches):
            counts, elements = flatten_list_array(chunk["elements"])
            set_idx, positions = expand_run_lengths(counts)
            sorted_elements = elements[
                np.lexsort(
                    (elements, freqs[frequent_index.get_indexer(elements)], set_idx)
                )
            ]
            in_prefix = (
                positions <= (counts - np.ceil(counts * threshold - 1e-6))[set_idx]
            )
            members = chunk.select(["node", "weight"]).take(set_idx[in_prefix])
            yield members.append_column("bucket", pa.array(sorted_elements[in_prefix]))

    return sets.mapInArrow(extract_prefixes, "node long, weight long, bucket long")


def _build_unlinked_tiles(
    members: DataFrame, edges: DataFrame, block: BlockSize
) -> DataFrame:
    """Build tiles that pair each block of unlinked members with every block in its group.

    Unlinked members are those not connected to the leader, and their blocks are numbered first.
    Blocks i <= j are compared in tile i * blocks + j.
    """
    linked_df = edges.where("src = leader").selectExpr(
        "leader", "dst AS node", "false AS stray"
    )
    flagged = stage(
        members.where("node != leader")
        .join(linked_df, ["leader", "node"], "left")
        .selectExpr("leader", "node", "weight", "coalesce(stray, true) AS stray")
    )
    block_counts = stage(
        flagged.frame.groupBy("leader", "stray")
        .agg(block.needed().alias("needed"))
        .groupBy("leader")
        .agg(expr("sum(if(stray, needed, 0)) AS strays"), expr("sum(needed) AS blocks"))
        .where("strays > 0")
    )
    own_block = "if(stray, pmod(xxhash64(node), strays), strays + pmod(xxhash64(node), blocks - strays))"
    other_blocks = "explode(sequence(0L, if(stray, blocks, strays) - 1))"
    return (
        flagged.frame.join(block_counts.frame, "leader")
        .selectExpr("*", f"{own_block} AS own", f"{other_blocks} AS other")
        .selectExpr(
            "leader",
            "node",
            "least(own, other) * blocks + greatest(own, other) AS tile",
        )
    )


def _compare_tiles(tiles: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Return each tile's spanning forest. The leader, if present, is its tree's only ``src``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        leaders = tile["leader"].to_numpy()
        nodes = tile["node"].to_numpy()
        order = np.lexsort((nodes, nodes != leaders))
        nodes = nodes[order]
        roots = nodes[
            spanning_forest(
                *flatten_list_array(tile["elements"].take(order)), threshold
            )
        ]
        return pa.table({"leader": leaders, "src": roots, "dst": nodes}).filter(
            roots != nodes
        )

    tile_sets = tiles.join(sets.select("node", "elements").hint("merge"), "node")
    return tile_sets.groupBy("leader", "tile").applyInArrow(
        find_tile_edges, "leader long, src long, dst long"
    )
