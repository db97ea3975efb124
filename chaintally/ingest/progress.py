"""Indexing progress: watermarks per event type and log counts per block chunk."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, greatest, lit, lower

from chaintally.abi import CORE_EVENTS, EventDefinition
from chaintally.functions.amounts import zero_if_null
from chaintally.operators.small import literal_table
from chaintally.sources.event_table import (
    is_per_contract,
    read_events,
    get_cached_event_stat,
    cache_event_stat,
)
from chaintally.sources.logs import (
    CHUNK_BLOCKS,
    LogRange,
    Token,
    chunk_table,
    select_logs,
)
from chaintally.sources.store import Snapshot, Transaction

# The highest stored block by contract and event type.
Watermarks = dict[tuple[str, str], int]

_WATERMARKS_PROPERTY = "heights"


def get_watermarks(
    snapshot: Snapshot, contracts: Sequence[str], events: Sequence[EventDefinition]
) -> Watermarks:
    """Return the last committed watermarks, falling back to a scan with ``compute_watermarks``."""
    cached = {
        (contract, name): block
        for contract, name, block in get_cached_event_stat(
            snapshot, _WATERMARKS_PROPERTY
        )
        or ()
    }
    if all(
        (contract, event.name) in cached for contract in contracts for event in events
    ):
        return {key: block for key, block in cached.items() if block is not None}
    return compute_watermarks(
        read_events(snapshot), contracts, events, is_per_contract(snapshot)
    )


def save_watermarks(
    transaction: Transaction,
    contracts: Sequence[str],
    events: Sequence[EventDefinition],
    watermarks: Watermarks,
) -> None:
    """Save the watermark for each given contract and event type, including those with no rows."""
    keys = [(contract, event.name) for contract in contracts for event in events]
    cache_event_stat(
        transaction, _WATERMARKS_PROPERTY, [[*key, watermarks.get(key)] for key in keys]
    )


def compute_watermarks(
    stored_events: DataFrame,
    contracts: Sequence[str],
    events: Sequence[EventDefinition],
    per_contract: bool,
) -> Watermarks:
    """Return the highest stored block for each given contract and event type that has rows.

    If ``per_contract`` is false, the table holds a single token and all rows are attributed to it.
    """
    contract_col = lower("address") if per_contract else lit(*contracts)
    watermarks = (
        stored_events.filter(col("event_type").isin([event.name for event in events]))
        .filter(contract_col.isin(list(contracts)))
        .groupBy(contract_col, "event_type")
        .agg(F.max("block_number"))
    )
    return {
        (contract, event_type): block
        for contract, event_type, block in watermarks.collect()
    }


def get_pending_ranges(
    tokens: Sequence[Token],
    events: Sequence[EventDefinition],
    watermarks: Watermarks,
    head: int | None,
) -> list[LogRange]:
    """Return the block ranges left to scan, from just after each watermark through ``head``."""
    ranges = []
    for token in tokens:
        for event in events:
            start = (
                watermarks.get((token.contract, event.name), token.start_block - 1) + 1
            )
            if head is not None and start <= head:
                ranges.append(LogRange(token.contract, event, start, head))
    return ranges


def get_resume_blocks(
    stored_events: DataFrame,
    start_block: int,
    head: int | None,
    events: Sequence[EventDefinition] = CORE_EVENTS,
) -> DataFrame:
    """Return the next block and remaining block count per event type of a single-token table."""
    event_names = [event.name for event in events]
    event_types = literal_table(
        stored_events.sparkSession,
        [(name,) for name in event_names],
        "event_type string",
    )
    event_stats = (
        stored_events.filter(col("event_type").isin(event_names))
        .groupBy("event_type")
        .agg(
            expr("count(1) AS stored_events"),
            expr("max(block_number) + 1 AS next_block"),
        )
    )
    remaining_blocks = (
        lit(0) if head is None else greatest(head + 1 - col("next_block"), lit(0))
    )
    return (
        event_types.join(event_stats, "event_type", "left")
        .fillna({"stored_events": 0, "next_block": start_block})
        .withColumn("blocks_to_scan", remaining_blocks.cast("long"))
    )


def count_logs_per_chunk(
    raw_logs: DataFrame, ranges: Sequence[LogRange], chunk_blocks: int = CHUNK_BLOCKS
) -> DataFrame:
    """Count distinct logs per contract, event type and chunk, keeping empty chunks to show gaps."""
    group_cols = ["contract", "event_type"]
    chunk_start_expr = (
        f"block_number - (block_number - from_block) % {chunk_blocks} AS chunk_start"
    )
    counts = (
        select_logs(raw_logs, ranges)
        .groupBy(*group_cols, expr(chunk_start_expr))
        .agg(count_distinct("block_hash", "log_index").alias("n_events"))
    )
    return (
        chunk_table(raw_logs.sparkSession, ranges, chunk_blocks)
        .join(counts, [*group_cols, "chunk_start"], "left")
        .select(
            *group_cols,
            "chunk_start",
            "chunk_end",
            zero_if_null("n_events").alias("n_events"),
        )
        .withColumn(
            "type_total", F.sum("n_events").over(Window.partitionBy(*group_cols))
        )
    )
