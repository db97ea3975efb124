"""Label propagation that finds the minimum node ID from which each node is reachable."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr

from chaintally.graph.model import sending_along
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import Staged, stage


def propagate_min_labels(edges: Staged) -> DataFrame:
    """Set each ``node``'s ``label`` to the minimum node ID that can reach it, including its own.

    In each iteration, a node whose label just decreased propagates it to its successors and to all
    nodes labelled with its ID, since it reaches those too. The second rule is pointer jumping, so a
    chain of n randomly ordered nodes converges in O(log n) iterations instead of n.
    """
    initial_candidates = edges.frame.selectExpr(
        "stack(2, src, src, dst, least(src, dst)) AS (node, label)"
    )
    updated_count = count_if("fell")
    state = stage(
        _aggregate_min_labels(initial_candidates.withColumn("former", col("node"))),
        fell=updated_count,
    )
    with sending_along(edges, state.rows) as join_edges:
        while state.measures["fell"]:
            frontier = Staged(state.frame.filter("fell"), state.measures["fell"])
            pointer_jumps = join_dimension(
                state, frontier.select("node AS label", "label AS offer"), ["label"]
            )
            messages = join_edges(frontier.frame.selectExpr("node AS src", "label"))
            candidates = union_by_name(
                pointer_jumps.selectExpr(
                    "node", "label AS former", "least(label, offer) AS label"
                ),
                messages.selectExpr("dst AS node", "label"),
            )
            state = state.replaced_by(
                _aggregate_min_labels(candidates), fell=updated_count
            )
    return state.frame.drop("fell")


def _aggregate_min_labels(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("node").agg(
        expr("min(label) AS label"), expr("min(label) < min(former) AS fell")
    )
