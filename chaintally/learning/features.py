"""Behavioural features for each account, derived only from event data."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, substring

from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger.events import (
    parse_approvals,
    parse_claims,
    parse_delegation_changes,
    to_double_entries,
    transfers,
)
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import stage

SEED = 7

# Each feature aggregates an account's per-counterparty transfer statistics. ``partners`` is the
# counterparty's degree (number of accounts it transacts with) in the same direction, which
# distinguishes individuals from exchanges without labels.
_SIDE_FEATURES = {
    "transfers": "sum(transfers)",
    "counterparties": "count(1)",
    "volume": "sum(volume)",
    "largest": "max(largest)",
    "smallest": "min(smallest)",
    "first_block": "min(first_block)",
    "last_block": "max(last_block)",
    "most_partners": "max(partners)",
    "fewest_partners": "min(partners)",
}
_DERIVED_FEATURES = {
    "spent_share": "try_divide(double(out_volume), in_volume)",
    "sends_per_receipt": "try_divide(out_transfers, in_transfers)",
    "largest_send_share": "try_divide(double(out_largest), in_largest)",
    "blocks_to_first_send": "out_first_block - in_first_block",
    "blocks_to_last_send": "out_last_block - in_last_block",
    "lifetime": "greatest(in_last_block, out_last_block) - least(in_first_block, out_first_block)",
}
_ACTION_FEATURES = (
    "claims",
    "approvals",
    "delegations",
    "self_delegations",
    "undelegations",
)

FEATURES = (
    "balance",
    *(f"{side}_{name}" for side in ("in", "out") for name in _SIDE_FEATURES),
    *_DERIVED_FEATURES,
    *_ACTION_FEATURES,
)


def is_holdout(address: Column) -> Column:
    """Return whether an address is in the deterministic 25% holdout set reserved for evaluation."""
    return substring(address, -1, 1).isin("0", "1", "2", "3")


def assemble_feature_vector(feature_cols: tuple[str, ...] = FEATURES) -> Column:
    """Assemble the feature columns into a vector, filling missing values with -1."""
    values = ", ".join(f"coalesce(double({name}), -1D)" for name in feature_cols)
    return array_to_vector(expr(f"array({values})")).alias("features")


def build_account_features(events: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for every account with a transfer. Amounts are exact, in base units."""
    edges = stage(
        to_double_entries(transfers(events))
        .groupBy("address", "counterparty", "is_credit")
        .agg(
            expr("count(1) AS transfers"),
            expr("sum(value) AS volume"),
            expr("max(value) AS largest"),
            expr("min(value) AS smallest"),
            expr("min(block_number) AS first_block"),
            expr("max(block_number) AS last_block"),
        )
    )
    degrees = edges.frame.groupBy("counterparty", "is_credit").agg(
        expr("count(1) AS partners")
    )
    side_aggs = [
        expr(f"{aggregate} FILTER (WHERE {condition}) AS {side}_{name}")
        for side, condition in (("in", "is_credit"), ("out", "NOT is_credit"))
        for name, aggregate in _SIDE_FEATURES.items()
    ]
    return (
        join_dimension(edges, stage(degrees), ["counterparty", "is_credit"])
        .groupBy("address")
        .agg(expr("sum(if(is_credit, volume, 0 - volume)) AS balance"), *side_aggs)
        .selectExpr(
            "*",
            *(f"{formula} AS {name}" for name, formula in _DERIVED_FEATURES.items()),
        )
        .join(_count_actions(events), "address", "left")
    )


def _count_actions(events: DataFrame) -> DataFrame:
    delegation_type_expr = f"""CASE delegate WHEN delegator THEN 'self_delegations'
                                   WHEN '{ZERO_ADDRESS}' THEN 'undelegations'
                                   ELSE 'delegations' END AS act"""
    actions = union_by_name(
        parse_claims(events).selectExpr("claimant AS address", "'claims' AS act"),
        parse_approvals(events).selectExpr("owner AS address", "'approvals' AS act"),
        parse_delegation_changes(events).selectExpr(
            "delegator AS address", delegation_type_expr
        ),
    )
    return actions.groupBy("address").agg(
        *(expr(f"count_if(act = '{a}') AS {a}") for a in _ACTION_FEATURES)
    )
