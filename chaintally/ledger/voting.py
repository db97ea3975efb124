"""Voting power and delegations. Power is the latest value emitted by the contract, never a sum."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, last

from chaintally.functions.amounts import zero_if_null
from chaintally.ledger.balances import (
    NOT_ZERO_ADDRESS,
    compute_current_balances,
    compute_period_changes,
)
from chaintally.ledger.events import CHAIN_ORDER, parse_delegation_changes, transfers
from chaintally.operators.keyed import last_per_key
from chaintally.operators.periods import Periods


def latest_power(power_changes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the latest voting power change per delegate and ``scope``. Supports streaming."""
    key_cols = ["delegate_address", *scope]
    order_cols = [name for name in CHAIN_ORDER if name not in scope]
    df = power_changes.select(*key_cols, "voting_power", "block_timestamp", *order_cols)
    return last_per_key(df, key_cols, order_cols)


def latest_delegations(changes: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each delegator's latest delegation, including zero-address and self-delegations."""
    key_cols = ["delegator", *scope]
    df = changes.select(
        *key_cols, "delegate", "prior_delegate", "block_timestamp", *CHAIN_ORDER
    )
    return last_per_key(df, key_cols, CHAIN_ORDER)


def compute_closing_power(power_changes: DataFrame, periods: Periods) -> DataFrame:
    """Compute each delegate's closing voting power and net change for periods with an update."""
    closing_power = latest_power(periods.assign(power_changes), ["period"])
    previous_power = lag("voting_power", default=0).over(
        periods.window(["delegate_address"])
    )
    change = (col("voting_power") - previous_power).alias("power_change")
    return closing_power.select("delegate_address", "period", "voting_power", change)


def compute_closing_holders(events: DataFrame, periods: Periods) -> DataFrame:
    """Return the holders at the end of every period with their ``balance`` and ``delegate``."""
    filled_states = periods.fill_forward(
        compute_closing_states(events, periods), ["address"]
    )
    return filled_states.filter(f"balance > 0 AND {NOT_ZERO_ADDRESS}")


def compute_closing_states(events: DataFrame, periods: Periods) -> DataFrame:
    """Compute each account's closing ``balance`` and ``delegate`` in periods that change either."""
    delegations = latest_delegations(
        periods.assign(parse_delegation_changes(events)), ["period"]
    )
    changes = compute_period_changes(transfers(events), periods).join(
        delegations.withColumnRenamed("delegator", "address"),
        ["address", "period"],
        "full",
    )
    running_window = periods.window(["address"])
    return changes.select(
        "address",
        "period",
        F.sum("change").over(running_window).alias("balance"),
        last("delegate", ignorenulls=True).over(running_window).alias("delegate"),
    )


def compute_delegated_balances(events: DataFrame) -> DataFrame:
    """Return each ``delegator`` with its current delegate and ``balance`` (0 if missing)."""
    balances = compute_current_balances(transfers(events)).withColumnRenamed(
        "address", "delegator"
    )
    return (
        latest_delegations(parse_delegation_changes(events))
        .join(balances, "delegator", "left")
        .withColumn("balance", zero_if_null("current_balance"))
        .selectExpr("delegator", "delegate AS delegate_address", "balance")
    )


def aggregate_delegated_balances(events: DataFrame) -> DataFrame:
    """Count each delegate's current delegators and those holding tokens, and sum their balances."""
    return (
        compute_delegated_balances(events)
        .groupBy("delegate_address")
        .agg(
            expr("count(1) AS delegators"),
            expr("count_if(balance > 0) AS funded_delegators"),
            expr("sum(balance) AS delegated_balance"),
        )
    )
