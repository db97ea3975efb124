"""Recommend delegates to undelegated holders based on the delegations of similar accounts.

Accounts are similar if they share a peer group (the ``circle`` column): an account and all of its
counterparties, with a global group as the fallback. A delegate's score is its highest share in any
of the holder's peer groups. This avoids pairwise account comparisons, and an exact ranking needs
only the top delegates of each group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr

from chaintally.functions.amounts import zero_if_null
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger.balances import NOT_ZERO_ADDRESS
from chaintally.ledger.events import (
    parse_delegation_changes,
    to_double_entries,
    transfers,
)
from chaintally.ledger.voting import latest_delegations
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.ordering import top_ranked
from chaintally.operators.staging import stage

_GLOBAL_GROUP = "everyone"


def recommend_delegates(
    events: DataFrame, top_k: int = 3, min_balance: int = 1
) -> DataFrame:
    """Return ranked recommendations for each undelegated account with at least ``min_balance``.

    ``circle`` is the recommendation's source peer group: a shared counterparty, or ``everyone``.
    """
    members = stage(_get_peer_group_members(events, min_balance)).frame
    # Keep one extra candidate in case the holder is itself one of its group's top delegates.
    top_delegates = stage(
        _get_top_delegates_per_group(members.filter("delegate IS NOT NULL"), top_k + 1)
    )
    candidates = (
        join_dimension(
            members.filter("delegate IS NULL").drop("delegate"),
            top_delegates,
            ["circle"],
            "inner",
        )
        .selectExpr("address", "circle", "inline(favourites)")
        .filter("delegate != address")
        .groupBy("address", "delegate")
        .agg(expr("max(struct(score, circle)) AS best"))
        .select("address", "delegate", "best.*")
    )
    ranked = top_ranked(
        candidates, [desc("score"), "delegate"], top_k, "rank", ["address"]
    )
    return ranked.selectExpr(
        "address",
        "rank AS suggestion_rank",
        "delegate AS delegate_address",
        "score",
        "circle",
    )


def _get_peer_group_members(events: DataFrame, min_balance: int) -> DataFrame:
    """Return the peer groups of accounts that delegate to others or qualify for recommendations."""
    entries = to_double_entries(transfers(events)).filter("counterparty != address")
    net_flows = stage(
        entries.groupBy("address", "counterparty").agg(F.sum("change").alias("net"))
    )
    delegations = latest_delegations(parse_delegation_changes(events)).filter(
        col("delegate") != ZERO_ADDRESS
    )
    accounts = stage(
        net_flows.frame.groupBy("address")
        .agg(F.sum("net").alias("balance"))
        .join(
            delegations.selectExpr("delegator AS address", "delegate"),
            "address",
            "full",
        )
        .filter(
            coalesce(
                expr("delegate != address"), zero_if_null("balance") >= min_balance
            )
        )
        .filter(NOT_ZERO_ADDRESS)
        .drop("balance")
    )
    return union_by_name(
        accounts.frame.selectExpr(
            "*", f"explode(array(address, '{_GLOBAL_GROUP}')) AS circle"
        ),
        join_dimension(
            net_flows.select("address", "counterparty AS circle"),
            accounts,
            ["address"],
            "inner",
        ),
    )


def _get_top_delegates_per_group(delegators: DataFrame, limit: int) -> DataFrame:
    """Return an array of up to ``limit`` most popular delegates for each peer group.

    Shares are smoothed by subtracting one standard deviation from the count and adding three to
    the denominator, so a small group outranks a large one only if its members strongly agree.
    """
    delegator_counts = delegators.groupBy("circle", "delegate").count()
    group_sizes = delegator_counts.groupBy("circle").agg(F.sum("count").alias("voters"))
    return (
        top_ranked(
            delegator_counts, [desc("count"), "delegate"], limit, "place", ["circle"]
        )
        .join(group_sizes, "circle")
        .withColumn("score", expr("(count - sqrt(count)) / (voters + 3)"))
        .groupBy("circle")
        .agg(expr("collect_list(struct(delegate, score)) AS favourites"))
    )
