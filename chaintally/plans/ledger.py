"""Extracts of the typed intermediate tables between events and views, for downstream tools."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.functions.amounts import cast_decimals_to_string
from chaintally.ledger import balances, events, voting
from chaintally.plans.defaults import stored_events

_EVENT_TIME_COLUMNS = ("block_number", "log_index", "block_timestamp")
_DELEGATION_COLUMNS = (
    "id",
    "delegator",
    "delegate",
    "prior_delegate",
    *_EVENT_TIME_COLUMNS,
)


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every well-formed transfer with its sender, receiver and value as columns."""
    return events.transfers(stored_events(spark, data_dir)).selectExpr(
        "id",
        "sender AS from_address",
        "receiver AS to_address",
        "string(value) AS value",
        *_EVENT_TIME_COLUMNS
    )


def delegation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every well-formed delegation change with its arguments as columns."""
    return events.parse_delegation_changes(stored_events(spark, data_dir)).select(
        *_DELEGATION_COLUMNS
    )


def latest_delegations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest delegation event for each delegator."""
    changes = events.parse_delegation_changes(stored_events(spark, data_dir))
    return voting.latest_delegations(changes).select(*_DELEGATION_COLUMNS)


def block_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's net balance change for every block in which it was active."""
    return cast_decimals_to_string(
        balances.compute_block_changes(events.transfers(stored_events(spark, data_dir)))
    )


def positive_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts with a positive current balance, regardless of past balances."""
    current_balances = balances.compute_current_balances(
        events.transfers(stored_events(spark, data_dir))
    )
    return cast_decimals_to_string(current_balances.filter("current_balance > 0"))
