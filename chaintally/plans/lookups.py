"""Saved queries and bulk lookups."""

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import lookups
from chaintally.functions.amounts import cast_decimals_to_string
from chaintally.sources.tables import read_tables


def filter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events matching each saved request's event type, contract and block range."""
    events, requests = read_tables(spark, data_dir, "chain_events", "range_requests")
    return lookups.filter_events(events, requests)


def search_args(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose payload contains the keys and values of each saved search."""
    events, searches = read_tables(spark, data_dir, "chain_events", "payload_searches")
    return lookups.search_args(events, searches)


def lookup_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested account's current balance, rank, delegate, power and delegators."""
    events, probes = read_tables(spark, data_dir, "chain_events", "account_probes")
    return cast_decimals_to_string(lookups.lookup_accounts(events, probes))


def balance_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active account's opening, closing, min and max balance per saved block range."""
    events, requests = read_tables(spark, data_dir, "chain_events", "range_requests")
    return cast_decimals_to_string(lookups.balance_ranges(events, requests))


def balances_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested account's balance as of the end of the requested block."""
    events, probes = read_tables(spark, data_dir, "chain_events", "account_probes")
    return cast_decimals_to_string(lookups.balances_at(events, probes))


def voting_power_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested delegate's voting power as of the end of the requested block."""
    events, probes = read_tables(spark, data_dir, "chain_events", "account_probes")
    return cast_decimals_to_string(lookups.voting_power_at(events, probes))


def total_supply_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return minted, burned and total supply amounts as of the end of each requested block."""
    events, probes = read_tables(spark, data_dir, "chain_events", "account_probes")
    return cast_decimals_to_string(lookups.total_supply_at(events, probes))
