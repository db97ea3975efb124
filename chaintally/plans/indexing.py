"""Jobs that write the event table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chaintally.functions.amounts import DECIMAL, Precision, cast_decimals_to_string
from chaintally.ingest import block_times, load, maintenance
from chaintally.ingest.indexer import index_token, index_tokens
from chaintally.ledger.views import build_account_overview
from chaintally.plans import defaults
from chaintally.sources.event_table import last_event_id, read_events
from chaintally.sources.logs import header_times
from chaintally.sources.tables import read_table

_EVENT_KEY_COLUMNS = ("event_type", "transaction_hash", "log_index")


def index_first_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    contract: str = defaults.NEW_TOKEN,
    precision: Precision = DECIMAL,
) -> DataFrame:
    """Index one listed token from scratch and return every account in the published views."""
    token = defaults.get_listed_token(spark, data_dir, contract)
    store = defaults.open_store(spark, target)
    source = defaults.export_source(spark, data_dir)
    index_token(token.contract, token.start_block, source, store, precision=precision)
    return build_account_overview(store.snapshot(), with_history_rows=True)


def index_incremental_run(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    contract: str = defaults.STORED_TOKEN,
    precision: Precision = DECIMAL,
) -> DataFrame:
    """Incrementally index the stored token up to the chain head and return its account overview."""
    token = defaults.get_listed_token(spark, data_dir, contract)
    store = defaults.open_event_store(spark, data_dir, target)
    source = defaults.export_source(spark, data_dir)
    index_token(token.contract, token.start_block, source, store, precision=precision)
    return build_account_overview(store.snapshot())


def index_all_tokens(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Index all listed tokens in one run at full 256-bit precision and return their accounts."""
    store = defaults.open_store(spark, target)
    index_tokens(
        defaults.tokens(spark, data_dir), defaults.export_source(spark, data_dir), store
    )
    return build_account_overview(store.snapshot()).drop(
        "latest_block_number", "delegated_timestamp"
    )


def load_decoded_events(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new, valid rows from ``decoded_logs`` to the event table and return them."""
    store = defaults.open_event_store(spark, data_dir, target)
    last_stored_id = last_event_id(store.snapshot())
    load.load_decoded(read_table(spark, data_dir, "decoded_logs"), store)
    appended = (
        read_events(store.snapshot())
        .filter(col("id") > last_stored_id)
        .drop("created_at")
    )
    return appended.select(
        *_EVENT_KEY_COLUMNS,
        *(name for name in appended.columns if name not in _EVENT_KEY_COLUMNS)
    )


def load_batches_all_or_nothing(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load only the fully valid batches of ``decoded_logs`` and report each batch's outcome."""
    store = defaults.open_event_store(spark, data_dir, target)
    return load.load_batches(read_table(spark, data_dir, "decoded_logs"), store)


def backfill_block_timestamps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill missing block timestamps and report how each event differs from ``chain_events``."""
    store = defaults.open_event_store(spark, data_dir, target)
    headers = read_table(spark, data_dir, "block_headers")
    block_times.backfill_block_times(store, partial(header_times, headers=headers))
    events_before = defaults.stored_events(spark, data_dir)
    events_after = read_events(store.snapshot())
    return block_times.classify_backfill_outcomes(events_before, events_after)


def migrate_event_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Normalize and deduplicate ``chain_events``, returning each event with its number of copies."""
    store = defaults.open_store(spark, target)
    maintenance.migrate_events(defaults.stored_events(spark, data_dir), store)
    snapshot = store.snapshot()
    events = read_events(snapshot).join(
        snapshot.read(maintenance.MERGED_EVENTS), "id", "left"
    )
    other_cols = [
        name
        for name in events.columns
        if name not in (*_EVENT_KEY_COLUMNS, "transaction_index")
    ]
    return events.select(*_EVENT_KEY_COLUMNS, *other_cols).fillna({"copies": 1})


def repair_reorganized_blocks(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Delete events from orphaned blocks, refresh the views and return the affected accounts."""
    store = defaults.open_event_store(spark, data_dir, target)
    events_before = read_events(store.snapshot())
    headers = read_table(spark, data_dir, "block_headers")
    orphaned = maintenance.repair_reorganized_blocks(store, headers, DECIMAL)
    return cast_decimals_to_string(
        maintenance.compute_reorg_impact(events_before, orphaned)
    )


def recover_missed_logs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    contract: str = defaults.STORED_TOKEN,
) -> DataFrame:
    """Load and return logs before the resume blocks that are missing from the event table."""
    store = defaults.open_event_store(spark, data_dir, target)
    raw_logs = read_table(spark, data_dir, "raw_logs")
    recovered = maintenance.recover_missed_logs(store, raw_logs, [contract])
    return recovered.select(*_EVENT_KEY_COLUMNS, "block_number", "block_hash")
