"""PageRank on the token transfer graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chaintally.graph.model import Graph, aggregate_flows, sending_along
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import stage


def compute_account_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank over a fixed number of iterations, weighted by value sent.

    Every iteration gives all accounts a uniform teleport weight, made up of the undamped share and
    the scores of dangling nodes. Scores are linear in these weights, so the job propagates one unit
    of mass from every account for 1, 2, 3... steps and takes a weighted sum of the resulting
    distributions at the end. Each step skips accounts that no longer receive any mass.
    """
    graph = Graph.of(
        aggregate_flows(events).selectExpr(
            "sender", "receiver", "double(volume) AS volume"
        )
    )
    outgoing_volume = stage(
        graph.edges.frame.groupBy("src").agg(F.sum("volume").alias("sent"))
    )
    edge_weight = (damping * col("volume") / col("sent")).alias("share")
    edges = stage(
        join_dimension(graph.edges, outgoing_volume, ["src"]).select(
            "src", "dst", edge_weight
        )
    )

    distributions = [graph.nodes.frame.selectExpr("node AS src", "1D AS mass")]
    total_masses = [float(graph.nodes.rows)]
    receiver = expr("dst AS src")
    incoming_mass = expr("sum(mass * share) AS mass")
    with sending_along(edges, graph.nodes.rows) as join_edges:
        for _ in range(iterations):
            distribution = stage(
                join_edges(distributions[-1]).groupBy(receiver).agg(incoming_mass),
                mass=F.sum("mass"),
            )
            distributions.append(distribution.frame)
            total_masses.append(distribution.measures["mass"] or 0.0)

    contributions = [
        distribution.selectExpr("src AS node", f"mass * {weight!r}D AS score")
        for distribution, weight in zip(
            distributions, _compute_teleport_weights(total_masses)
        )
    ]
    scores = (
        union_by_name(*contributions).groupBy("node").agg(F.sum("score").alias("score"))
    )
    return graph.nodes.frame.join(scores, "node").select("address", "score")


def _compute_teleport_weights(total_masses: list[float]) -> list[float]:
    """Return the per-iteration teleport weights that keep the total score at 1, latest first."""
    num_accounts, weights = total_masses[0] or 1.0, []
    for _ in total_masses:
        propagated_mass = sum(
            weight * mass for weight, mass in zip(weights, total_masses[1:])
        )
        weights.insert(0, (1 - propagated_mass) / num_accounts)
    return weights
