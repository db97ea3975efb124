"""Streaming aggregations over stored events. Their results do not depend on arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from chaintally.functions.amounts import DECIMAL, Precision, cast_decimals_to_string
from chaintally.functions.dates import SECONDS_PER_HOUR, floor_to
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.ledger import views, voting
from chaintally.ledger.events import (
    CHAIN_ORDER,
    parse_delegation_changes,
    to_double_entries,
    parse_power_changes,
    transfers,
)
from chaintally.operators.keyed import union_by_name


def current_balances(events: DataFrame, precision: Precision = DECIMAL) -> DataFrame:
    """Return each account's balance and last active block, keyed by ``address``."""
    return views.current_token_balances(events, precision)


def current_delegate_power(events: DataFrame) -> DataFrame:
    """Return each delegate's latest voting power in chain order, keyed by ``delegate_address``."""
    return voting.latest_power(parse_power_changes(events, as_text=True)).select(
        "delegate_address",
        "voting_power",
        "block_number",
        "block_timestamp",
        "log_index",
    )


def current_delegations(events: DataFrame, precision: Precision = DECIMAL) -> DataFrame:
    """Return each delegator's latest delegation and balance, keyed by ``delegator``.

    Both are kept in one state row per account, so a transfer updates a delegator without a join,
    and the balance is already available when an account first delegates.
    """
    delegation_struct = struct(
        *CHAIN_ORDER, "delegate", "prior_delegate", "block_timestamp"
    )
    entries = to_double_entries(transfers(events, precision), precision)
    updates = union_by_name(
        entries.selectExpr("address AS delegator", "change"),
        parse_delegation_changes(events).select(
            "delegator", delegation_struct.alias("delegation")
        ),
    )
    accounts = updates.groupBy("delegator").agg(
        precision.sum(col("change")).alias("balance"),
        F.max("delegation").alias("delegation"),
    )
    return accounts.filter("delegation IS NOT NULL").select(
        "delegator",
        coalesce(precision.text("balance"), lit("0")).alias("delegator_balance"),
        "delegation.delegate",
        "delegation.prior_delegate",
        expr("delegation.block_timestamp AS delegated_timestamp"),
    )


def hourly_volume(events: DataFrame) -> DataFrame:
    """Aggregate transfers by hour of block time (``hour_start``). Late events update their hour."""
    hour_start = floor_to(col("block_timestamp"), SECONDS_PER_HOUR).alias("hour_start")
    hourly_stats = (
        transfers(events.filter("block_timestamp IS NOT NULL"))
        .groupBy(hour_start)
        .agg(
            expr("count(1) AS transfers"),
            expr("sum(value) AS volume"),
            expr("max(value) AS largest_value"),
            expr(f"sum(if(sender = '{ZERO_ADDRESS}', value, 0)) AS minted"),
            expr(f"sum(if(receiver = '{ZERO_ADDRESS}', value, 0)) AS burned"),
        )
    )
    return cast_decimals_to_string(hourly_stats)
