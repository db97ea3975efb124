"""Connected components of the transfer graph, for detecting same-owner wallets and airdrop farms."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chaintally.graph.model import (
    Graph,
    add_reverse_edges,
    resolve_final_labels,
    aggregate_non_service_flows,
    relabel,
)
from chaintally.ledger.events import parse_claims
from chaintally.operators.joins import join_dimension
from chaintally.operators.staging import Staged, stage


def find_transfer_components(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each connected account's component ID (minimum address), size and claimant count."""
    graph = Graph.of(
        aggregate_non_service_flows(events, labels).select("sender", "receiver")
    )
    members = find_weakly_connected_components(graph.nodes, graph.edges)
    claimants = (
        parse_claims(events)
        .selectExpr("claimant AS address", "true AS claimed")
        .distinct()
    )
    components = (
        members.frame.join(claimants, "address", "left")
        .groupBy("label")
        .agg(
            expr("min(address) AS component"),
            expr("count(1) AS component_size"),
            expr("count(claimed) AS claimants"),
        )
    )
    return join_dimension(members, stage(components), ["label"]).select(
        "address", "component", "component_size", "claimants"
    )


def find_weakly_connected_components(nodes: Staged, edges: Staged) -> Staged:
    """Add a ``label`` column identifying each node's weakly connected component.

    At each level, every node takes the minimum of itself and its neighbours as its parent, then
    merges into its grandparent. With randomly ordered node IDs, each level contracts the graph by a
    constant factor, so n nodes need about log n levels, each cheaper than the last.
    """
    levels, edges = [], edges.select("src", "dst")
    while edges.rows:
        neighbours = add_reverse_edges(edges.frame).groupBy(expr("src AS node"))
        parents = stage(neighbours.agg(expr("min(least(src, dst)) AS target")))
        levels.append(Staged(relabel(parents, parents, "target"), parents.rows))
        contracted_edges = relabel(edges, levels[-1], "src", "dst").filter("src != dst")
        canonical_edges = contracted_edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        )
        edges = edges.replaced_by(canonical_edges.distinct())
    return resolve_final_labels(nodes, levels)
