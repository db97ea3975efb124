"""Circular token flow detection using strongly connected components (SCCs).

Source and sink nodes are trimmed first. Each remaining node is labelled with its minimum upstream
and minimum downstream node. Members of an SCC share both labels, so edges between differently
labelled nodes are removed, and nodes whose two labels are equal form a complete SCC, regardless of
its size. The process repeats on the remaining graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chaintally.graph.model import Graph, aggregate_non_service_flows
from chaintally.graph.reachability import propagate_min_labels
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import Staged, stage

# Keep trimming while an iteration removes at least this fraction of the edges. Trimming shortens a
# long path by only two edges per iteration, whereas label propagation needs O(log n) iterations.
_MIN_TRIM_FRACTION = 0.05
_REVERSE_NODE_OFFSET = 2**62


def find_circular_flow_groups(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each account on a cycle, with its SCC's minimum address, size and internal volume."""
    graph = Graph.of(aggregate_non_service_flows(events, labels).drop("transfers"))
    members = find_strongly_connected_components(graph.edges)
    internal_edges = _filter_same_label_edges(graph.edges, members, "group")
    # Every member has an outgoing internal edge, so the senders are exactly the members.
    senders = internal_edges.groupBy(expr("src AS node"), "group").agg(
        F.sum("volume").alias("volume")
    )
    accounts = stage(senders.join(graph.nodes.frame, "node"))
    groups = accounts.frame.groupBy("group").agg(
        expr("min(address) AS group_id"),
        expr("count(1) AS group_size"),
        expr("sum(volume) AS inner_volume"),
    )
    return join_dimension(accounts, stage(groups), ["group"]).select(
        "address", "group_id", "group_size", "inner_volume"
    )


def find_strongly_connected_components(edges: Staged) -> Staged:
    """Return ``node`` and ``group`` for SCCs of two or more nodes. Edges must not be self-loops."""
    components = [edges.frame.limit(0).selectExpr("src AS node", "src AS group")]
    edges = _trim_sources_and_sinks(edges.select("src", "dst"))
    while edges.rows:
        node_labels = _label_forward_backward(edges)
        internal_edges = edges.replaced_by(
            _filter_same_label_edges(edges, node_labels, "part"),
            open=expr("count_if(part[0] != part[1])"),
        )
        node_labels.free()
        resolved_edges = internal_edges.frame.filter("part[0] = part[1]")
        components.append(resolved_edges.selectExpr("src AS node", "part[0] AS group"))
        unresolved_edges = internal_edges.frame.filter("part[0] != part[1]").drop(
            "part"
        )
        edges = _trim_sources_and_sinks(
            Staged(unresolved_edges, internal_edges.measures["open"])
        )
    return stage(union_by_name(*components).distinct())


def _trim_sources_and_sinks(edges: Staged) -> Staged:
    """Remove the edges of source and sink nodes, which cannot be part of a cycle."""
    while previous_count := edges.rows:
        endpoints = edges.frame.selectExpr(
            "stack(2, src, true, dst, false) AS (node, sends)"
        )
        node_flags = endpoints.groupBy("node").agg(
            expr("min(sends) != max(sends) AS passes")
        )
        intermediate_nodes = Staged(node_flags.filter("passes"), edges.rows)
        edges = edges.replaced_by(
            _filter_same_label_edges(edges, intermediate_nodes, "passes").drop("passes")
        )
        if previous_count - edges.rows < _MIN_TRIM_FRACTION * previous_count:
            break
    return edges


def _label_forward_backward(edges: Staged) -> Staged:
    """Label each ``node`` with its minimum upstream and downstream nodes, stored in ``part``."""
    # Negative node IDs form a reversed copy of the graph, so one loop labels both directions.
    combined_edges = edges.frame.selectExpr(
        f"stack(2, src, dst, dst - {_REVERSE_NODE_OFFSET}, src - {_REVERSE_NODE_OFFSET}) AS (src, dst)"
    )
    labels = propagate_min_labels(Staged(combined_edges, 2 * edges.rows))
    labels_by_node = labels.groupBy(expr(f"pmod(node, {_REVERSE_NODE_OFFSET}) AS node"))
    return stage(
        labels_by_node.agg(
            expr(f"array(max(label), min(label) + {_REVERSE_NODE_OFFSET}) AS part")
        )
    )


def _filter_same_label_edges(
    edges: DataFrame | Staged, nodes: Staged, label_column: str
) -> DataFrame:
    """Keep edges whose endpoints are both in ``nodes`` with the same ``label_column`` value."""
    with_src_label = join_dimension(edges, nodes.renamed(node="src"), ["src"], "inner")
    with_labels = join_dimension(
        with_src_label,
        nodes.renamed(node="dst", **{label_column: "_other"}),
        ["dst"],
        "inner",
    )
    return with_labels.filter(col(label_column) == col("_other")).drop("_other")
