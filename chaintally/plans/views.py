"""The six views derived from ``chain_events``, built individually or published together."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chaintally.analytics import tokens
from chaintally.functions.amounts import DECIMAL, Precision
from chaintally.ledger import views
from chaintally.plans.defaults import REFRESH_TIME, open_store, stored_events
from chaintally.sources.tables import read_table


def refresh_views(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    precision: Precision = DECIMAL,
) -> DataFrame:
    """Publish all six views atomically and return the union of their rows, labelled by view."""
    store = open_store(spark, target)
    events = stored_events(spark, data_dir)
    return views.union_all_views(views.refresh_views(store, precision, events=events))


def token_balances(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    precision: Precision = DECIMAL,
) -> DataFrame:
    """Write each account's balance after every block in which it sent or received tokens."""
    rows = views.token_balances(stored_events(spark, data_dir), precision)
    return _write_single_view("token_balances", rows, target)


def current_token_balances(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    precision: Precision = DECIMAL,
) -> DataFrame:
    """Write the current balance and last active block of every account."""
    rows = views.current_token_balances(stored_events(spark, data_dir), precision)
    return _write_single_view("current_token_balances", rows, target)


def top_1000_holders(
    spark: SparkSession, data_dir: str, precision: Precision = DECIMAL
) -> DataFrame:
    """The 1,000 accounts with the largest current balances, ranked."""
    return views.build_top_holders(
        views.current_token_balances(stored_events(spark, data_dir), precision)
    )


def delegate_power(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    refreshed_at: datetime = REFRESH_TIME,
) -> DataFrame:
    """Write each delegate's full voting power history, as emitted by the contract."""
    rows = views.delegate_power(stored_events(spark, data_dir), refreshed_at)
    return _write_single_view("delegate_power", rows, target)


def current_delegate_power(
    spark: SparkSession, data_dir: str, refreshed_at: datetime = REFRESH_TIME
) -> DataFrame:
    """Return the current voting power of every delegate, including those with zero power."""
    return views.compute_latest_delegate_power(
        stored_events(spark, data_dir), refreshed_at
    )


def current_delegations(
    spark: SparkSession, data_dir: str, precision: Precision = DECIMAL
) -> DataFrame:
    """Return each delegator's latest delegation and current balance."""
    events = stored_events(spark, data_dir)
    return views.current_delegations(
        events, views.current_token_balances(events, precision)
    )


def wide_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balance history of every contract in the log export, exact beyond 78 digits."""
    return tokens.wide_balances(read_table(spark, data_dir, "raw_logs"))


def _write_single_view(name: str, rows: DataFrame, target: str | None) -> DataFrame:
    with open_store(rows.sparkSession, target).transaction() as transaction:
        return views.write_view(transaction, name, rows)
