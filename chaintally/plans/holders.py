"""Reports on holders, their transfers and their activity over time."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import accounts, activity, holders
from chaintally.functions.amounts import cast_decimals_to_string
from chaintally.plans.defaults import stored_events
from chaintally.sources.tables import read_tables


def holder_rich_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all holders, with balances in whole tokens and their cumulative share of holdings."""
    return holders.holder_rich_list(stored_events(spark, data_dir))


def holder_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gini coefficient, top holder shares and minimum holder count for a majority."""
    return cast_decimals_to_string(
        holders.holder_concentration(stored_events(spark, data_dir))
    )


def time_weighted_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted average balances from the first to the last vote snapshot, for rewards."""
    events, vote_snapshots = read_tables(
        spark, data_dir, "chain_events", "vote_snapshots"
    )
    block_range = vote_snapshots.selectExpr(
        "coalesce(min(block_number), 1)", "coalesce(max(block_number), 0)"
    )
    return cast_decimals_to_string(
        holders.time_weighted_balances(events, *block_range.first())
    )


def holder_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for holder cohorts, grouped by the month they first held tokens."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return cast_decimals_to_string(holders.holder_cohort_retention(events, headers))


def holding_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's continuous holding periods with their peak balances."""
    return cast_decimals_to_string(
        holders.holding_periods(stored_events(spark, data_dir))
    )


def account_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a debit and a credit for every transfer, with the running balance after each."""
    return cast_decimals_to_string(
        accounts.account_statements(stored_events(spark, data_dir))
    )


def fifo_lot_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match outgoing transfers to incoming lots in FIFO order, with holding times."""
    return cast_decimals_to_string(
        accounts.fifo_lot_matches(stored_events(spark, data_dir))
    )


def round_trip_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transfers whose exact amount was returned directly to the sender within about a day."""
    return cast_decimals_to_string(
        accounts.round_trip_transfers(stored_events(spark, data_dir))
    )


def open_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrevoked approvals and how much of the owner's balance they expose."""
    return cast_decimals_to_string(
        accounts.open_approvals(stored_events(spark, data_dir))
    )


def airdrop_claim_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each airdrop claimant delegated, transferred or held tokens after claiming."""
    return cast_decimals_to_string(
        accounts.airdrop_claim_outcomes(stored_events(spark, data_dir))
    )


def daily_transfer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily transfer counts, volume, median amount, and active and new addresses."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return cast_decimals_to_string(activity.daily_transfer_activity(events, headers))


def daily_supply_and_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute end-of-day supply, holders, active delegates and delegated voting power."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return cast_decimals_to_string(activity.daily_supply_and_holders(events, headers))


def monthly_category_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly token flows between account categories, e.g. exchange inflows and outflows."""
    tables = read_tables(
        spark, data_dir, "chain_events", "block_headers", "account_labels"
    )
    return cast_decimals_to_string(activity.monthly_category_flows(*tables))
