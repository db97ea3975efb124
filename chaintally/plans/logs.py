"""Individual indexing steps, for monitoring and debugging a run."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintally.abi import TOKEN_EVENTS
from chaintally.analytics import tokens
from chaintally.ingest import block_times, decode, load, progress, validate
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.keyed import union_by_name
from chaintally.plans import defaults
from chaintally.sources.logs import (
    header_times,
    max_block_number,
    select_logs,
    token_ranges,
)
from chaintally.sources.tables import read_table, read_tables


def scan_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed token's raw core event logs from its start block to the chain head."""
    raw_logs, headers = read_tables(spark, data_dir, "raw_logs", "block_headers")
    ranges = token_ranges(defaults.tokens(spark, data_dir), max_block_number(headers))
    return select_logs(raw_logs, ranges).select(
        "contract",
        "event_type",
        "block_number",
        "block_hash",
        "log_index",
        "transaction_hash",
        "topics",
        "data",
    )


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct decodable log with its event name and its arguments as JSON."""
    decoded = decode.decode_logs(read_table(spark, data_dir, "raw_logs"), TOKEN_EVENTS)
    return decoded.selectExpr(
        "block_hash",
        "log_index",
        "block_number",
        "address AS contract",
        "transaction_hash",
        "event_type",
        "args",
    ).distinct()


def rejected_logs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine logs that cannot be decoded and return each with its rejection reason."""
    store = defaults.open_store(spark, target)
    with store.transaction() as transaction:
        load.quarantine_logs(
            transaction, read_table(spark, data_dir, "raw_logs"), TOKEN_EVENTS
        )
    quarantined = store.snapshot().read(load.REJECTED_LOGS)
    return quarantined.selectExpr(
        "block_hash",
        "log_index",
        "block_number",
        "lower(address) AS contract",
        "reason",
        "copies",
    )


def validate_events(
    spark: SparkSession, data_dir: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Split decoded logs into valid and rejected tables and return all with any rejection reason."""
    valid, rejected = validate.validate_events(
        read_table(spark, data_dir, "decoded_logs"), strict
    )
    outputs = {"valid_arrivals": valid, "rejected_arrivals": rejected}
    with defaults.open_store(spark, target).transaction() as transaction:
        run_concurrently(
            spark,
            *(partial(transaction.replace, *output) for output in outputs.items())
        )
    return union_by_name(*map(transaction.read, outputs)).select(
        "arrival_id",
        "event_type",
        "transaction_hash",
        "address",
        "block_hash",
        "reason",
    )


def resume_blocks(
    spark: SparkSession, data_dir: str, start_block: int = defaults.START_BLOCK
) -> DataFrame:
    """Return the next run's resume block and its lag behind the chain head for each core event."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return progress.get_resume_blocks(events, start_block, max_block_number(headers))


def chunk_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logs per listed token, core event and 100,000-block chunk, including empty chunks."""
    raw_logs, headers = read_tables(spark, data_dir, "raw_logs", "block_headers")
    ranges = token_ranges(defaults.tokens(spark, data_dir), max_block_number(headers))
    return progress.count_logs_per_chunk(raw_logs, ranges)


def missing_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List blocks with missing event timestamps, with the header timestamp or why it is unavailable."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return header_times(block_times.count_missing_timestamps_by_block(events), headers)


def estimate_block_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate missing timestamps, with bounds, for blocks that have no header to backfill from."""
    events, headers = read_tables(spark, data_dir, "chain_events", "block_headers")
    return block_times.estimate_block_times(events, headers)


def reorganized_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize orphaned blocks in the log export, to assess the export before loading it."""
    return tokens.reorganized_blocks(
        *read_tables(spark, data_dir, "raw_logs", "block_headers")
    )


def token_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize transfers, holders and net issuance per listed token from stored events and logs."""
    tables = read_tables(spark, data_dir, "raw_logs", "chain_events", "token_contracts")
    head_block = max_block_number(read_table(spark, data_dir, "block_headers"))
    return tokens.token_summaries(*tables, head_block)
