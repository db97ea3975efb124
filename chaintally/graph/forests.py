"""Root resolution for delegation and funding chains, where each account has at most one parent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger.events import (
    chain_position,
    parse_delegation_changes,
    get_payments,
)
from chaintally.ledger.labels import get_service_addresses
from chaintally.ledger.voting import latest_delegations
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import first_per_key
from chaintally.operators.staging import Staged, stage


def resolve_roots(parent_links: DataFrame) -> Staged:
    """Replace each ``address``'s ``parent`` with its ``root``, its ``depth`` and an ``ends`` flag.

    A root has a null parent or no row. Pointer jumping resolves depth n in log n iterations. Once
    an iteration resolves no new address, the remaining ones are on a cycle or lead into one, and
    their ``ends`` stays false.
    """
    other_columns = [name for name in parent_links.columns if name != "parent"]
    initial_state = parent_links.selectExpr(
        *other_columns,
        "coalesce(parent, address) AS root",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS ends",
    )
    unfinished_count = expr("count_if(NOT ends)")
    state = stage(initial_state, unfinished=unfinished_count)
    previous_count = None
    while state.measures["unfinished"] not in (0, previous_count):
        previous_count = state.measures["unfinished"]
        ancestors = state.select("address AS root", "struct(root, depth, ends) AS next")
        next_state = join_dimension(state, ancestors, ["root"]).selectExpr(
            *other_columns,
            "coalesce(next.root, root) AS root",
            "depth + coalesce(next.depth, 0) AS depth",
            "coalesce(next.ends, true) AS ends",
        )
        state = state.replaced_by(next_state, unfinished=unfinished_count)
    return state


def resolve_delegation_chains(events: DataFrame) -> DataFrame:
    """Return each delegator's final delegate and hop count, or flag its chain as cyclic."""
    parent_links = latest_delegations(parse_delegation_changes(events)).selectExpr(
        "delegator AS address",
        f"if(delegate IN (delegator, '{ZERO_ADDRESS}'), NULL, delegate) AS parent",
    )
    return resolve_roots(parent_links).frame.selectExpr(
        "address AS delegator",
        "if(ends, root, NULL) AS end_address",
        "if(ends, depth, NULL) AS hops",
        "NOT ends AS loops",
    )


def build_funding_trees(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Find each account's first funder and trace it back to the root of the funding tree.

    A funder counts as a parent only if it is not a service and was itself funded earlier.
    """
    payments = get_payments(events).select(
        expr("receiver AS address"),
        expr("sender AS funder"),
        chain_position().alias("funded_at"),
    )
    first_payments = first_per_key(payments, ["address"], ["funded_at"])
    fundings = stage(
        first_payments.join(get_service_addresses(labels), "address", "left_anti")
    )
    funders = fundings.select("address AS funder", "funded_at AS funder_funded_at")
    parent_links = join_dimension(fundings, funders, ["funder"]).selectExpr(
        "address", "funder", "if(funder_funded_at < funded_at, funder, NULL) AS parent"
    )
    tree_nodes = resolve_roots(parent_links)
    tree_sizes = stage(
        tree_nodes.frame.groupBy("root").agg(expr("count(1) AS tree_size"))
    )
    return join_dimension(tree_nodes, tree_sizes, ["root"]).select(
        "address", "funder", "root", "depth", "tree_size"
    )
