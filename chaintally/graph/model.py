"""The account graph model and helpers shared by the iterative algorithms."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, expr, xxhash64

from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger.events import get_payments
from chaintally.ledger.labels import get_service_addresses
from chaintally.operators.joins import SaltedFrame, fits_broadcast, join_dimension
from chaintally.operators.ordering import with_increasing_id
from chaintally.operators.staging import Staged, stage


@dataclass(frozen=True)
class Graph:
    """A graph of ``nodes`` (``node``, ``address``) and ``edges`` (``src``, ``dst``, any attributes).

    Node IDs are integers, which are much cheaper to shuffle and compare than addresses. They are
    assigned in address hash order, so the order is deterministic but independent of the topology.
    """

    nodes: Staged
    edges: Staged

    @classmethod
    def of(cls, pairs: DataFrame) -> "Graph":
        """Build a graph with one edge per row, from ``sender`` to ``receiver``."""
        edges = stage(pairs)
        addresses = edges.frame.selectExpr(
            "explode(array(sender, receiver)) AS address"
        ).distinct()
        nodes = stage(
            with_increasing_id(addresses, [xxhash64("address"), "address"], "node")
        )
        for address_column, node_column in (("sender", "src"), ("receiver", "dst")):
            edges = join_dimension(
                edges,
                nodes.renamed(address=address_column, node=node_column),
                [address_column],
            ).drop(address_column)
        return cls(nodes, stage(edges))


def aggregate_flows(events: DataFrame) -> DataFrame:
    """Aggregate payments into ``transfers`` and ``volume`` per ``sender`` and ``receiver``.

    Mints and burns are excluded.
    """
    return _aggregate_by_pair(
        get_payments(events).filter(f"'{ZERO_ADDRESS}' NOT IN (sender, receiver)")
    )


def aggregate_non_service_flows(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate payments like ``aggregate_flows``, excluding those to or from a service."""
    services = stage(get_service_addresses(labels))
    payments = get_payments(events).select("id", "sender", "receiver", "value")
    for address_column in ("sender", "receiver"):
        payments = join_dimension(
            payments,
            services.renamed(address=address_column),
            [address_column],
            "left_anti",
        )
    return _aggregate_by_pair(payments)


def _aggregate_by_pair(payments: DataFrame) -> DataFrame:
    return payments.groupBy("sender", "receiver").agg(
        expr("count(1) AS transfers"), expr("sum(value) AS volume")
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", *other_columns
    )


def relabel(df: DataFrame | Staged, node_mapping: Staged, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their ``target`` in ``node_mapping``, if any."""
    for column in columns:
        joined = join_dimension(
            df, node_mapping.select(f"node AS {column}", "target AS _target"), [column]
        )
        df = joined.withColumn(column, coalesce("_target", column)).drop("_target")
    return df


def resolve_final_labels(nodes: Staged, levels: Sequence[Staged]) -> Staged:
    """Add each ``node``'s final ``label`` by composing the mappings of all contraction levels.

    Each level must list all nodes that are still active. Composition starts from the last level,
    which is the smallest, so the full node set is joined only once.
    """
    *earlier_levels, composed = nodes.select("*", "node AS target"), *levels
    for level in reversed(earlier_levels):
        composed = Staged(relabel(level, composed, "target"), level.rows)
    return stage(composed.frame.withColumnRenamed("target", "label"))


@contextmanager
def sending_along(
    edges: Staged, nodes: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins messages (one per ``src``, at most ``nodes`` rows) to the edges.

    Messages are broadcast if they fit. Otherwise the edges are shuffled, sorted and cached once,
    with salting to spread high-degree nodes across tasks. Either way, each join moves only the
    messages.
    """
    if fits_broadcast(nodes):
        yield lambda messages: edges.frame.join(broadcast(messages), "src")
    else:
        salted_edges = SaltedFrame(edges, ["src"])
        with salted_edges.cached():
            yield salted_edges.join
