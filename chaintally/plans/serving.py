"""Queries served from an index. Each plan publishes its tables first, then queries them."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintally.analytics.index_health import check_index_health
from chaintally.functions.amounts import DECIMAL, cast_decimals_to_string
from chaintally.ingest.indexer import index_tokens
from chaintally.ledger import serving
from chaintally.ledger.views import refresh_views
from chaintally.plans import defaults
from chaintally.sources.tables import read_table, read_tables

# The change feed's baseline views are built from the events loaded before this time.
FEED_START = datetime(2024, 1, 1, tzinfo=UTC)


def read_published_views(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return each requested account's details using key lookups on the published views."""
    store = defaults.open_store(spark, target)
    refresh_views(store, DECIMAL, events=defaults.stored_events(spark, data_dir))
    return serving.get_account_details(
        spark, store.root, read_table(spark, data_dir, "account_probes")
    )


def sql_amount_bands(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Compute histograms of balances, voting power and delegations with SQL over the views."""
    store = defaults.open_store(spark, target)
    published = refresh_views(
        store, DECIMAL, events=defaults.stored_events(spark, data_dir)
    )
    return cast_decimals_to_string(serving.compute_amount_histogram(published))


def view_change_feed(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    since: datetime = FEED_START,
) -> DataFrame:
    """Return the six views' inserts, updates and deletes caused by loads at or after ``since``."""
    store = defaults.open_store(spark, target)
    events = defaults.stored_events(spark, data_dir)
    baseline = refresh_views(
        store, DECIMAL, events=events.filter(col("created_at") < since)
    )
    return serving.publish_changes(
        baseline, refresh_views(store, DECIMAL, events=events), store
    )


def report_on_own_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index every listed token and report index inconsistencies per token."""
    store = defaults.open_store(spark, target)
    index_tokens(
        defaults.tokens(spark, data_dir), defaults.export_source(spark, data_dir), store
    )
    headers, token_contracts = read_tables(
        spark, data_dir, "block_headers", "token_contracts"
    )
    return check_index_health(spark, store.root, headers, token_contracts)
