"""Event table maintenance: migration, reorg repair, backfill of missed logs and compaction."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from chaintally.abi import CORE_EVENTS, EventDefinition
from chaintally.filesystem import get_total_size
from chaintally.functions.amounts import WIDE, Precision, zero_if_null
from chaintally.functions.hex_text import normalize_hash
from chaintally.ingest.decode import decode_logs
from chaintally.ingest.load import (
    CONTRACT_EVENT_KEY,
    EVENT_KEY,
    LOG_PRIORITY,
    find_new_events,
    normalize_keys,
)
from chaintally.ingest.progress import compute_watermarks
from chaintally.ingest.runs import record_run
from chaintally.ledger.events import (
    CHAIN_ORDER,
    build_account_entries,
    last_by_position,
)
from chaintally.ledger.views import write_views
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.keyed import first_per_key
from chaintally.operators.staging import Staged, stage
from chaintally.sources.event_table import (
    EVENTS,
    append_events,
    has_events,
    is_per_contract,
    read_events,
    rewrite_events,
    write_events,
)
from chaintally.sources.logs import NO_LOWER_BOUND, LogRange, select_logs
from chaintally.sources.store import Store

logger = logging.getLogger(__name__)

MERGED_EVENTS = "merged_events"


@dataclass(frozen=True)
class MigrationReport:
    """Row counts for a migration: read, kept and removed as duplicates."""

    read: int
    kept: int
    removed: int


def migrate_events(source_df: DataFrame, store: Store) -> MigrationReport:
    """Normalize and deduplicate an exported event table, and write it to an empty store.

    The row with the lowest id is kept for each normalized key. The ``merged_events`` table lists
    the retained ids that had duplicates.
    """
    normalized = normalize_keys(source_df).withColumn(
        "block_hash", normalize_hash(col("block_hash"))
    )
    with store.transaction() as transaction:
        if has_events(transaction):
            raise ValueError(
                f"{store.root} already holds events; migrate into a new folder."
            )
        deduplicated = stage(
            first_per_key(normalized, EVENT_KEY, ["id"], "copies"), read=F.sum("copies")
        )
        write_events(transaction, deduplicated.frame.repartitionByRange(*CHAIN_ORDER))
        transaction.replace(
            MERGED_EVENTS,
            deduplicated.frame.filter("copies > 1").select("id", "copies"),
        )
        input_count = deduplicated.measures["read"] or 0
        report = MigrationReport(
            input_count, deduplicated.rows, input_count - deduplicated.rows
        )
        record_run(transaction, "migrate", **asdict(report))
    logger.info(
        "Read %d events, kept %d, removed %d", report.read, report.kept, report.removed
    )
    return report


def find_orphaned_blocks(df: DataFrame, headers: DataFrame) -> Staged:
    """Return the blocks in a log or event table whose hash differs from the canonical header's.

    ``block_hash`` keeps its input format, and ``prevailing_hash`` holds the canonical hash.
    """
    normalized_hash = normalize_hash(col("block_hash"))
    canonical_blocks = headers.select(
        "block_number", normalized_hash.alias("prevailing_hash")
    )
    blocks = (
        df.select("block_number", "block_hash")
        .distinct()
        .join(canonical_blocks, "block_number")
    )
    return stage(blocks.filter(normalized_hash != col("prevailing_hash")))


def flag_orphans(df: DataFrame, orphaned_blocks: Staged) -> DataFrame:
    """Add an ``orphaned`` flag marking rows in the blocks returned by ``find_orphaned_blocks``."""
    blocks = broadcast_if_small(orphaned_blocks.frame, orphaned_blocks.rows)
    joined = df.join(blocks, ["block_number", "block_hash"], "left")
    return joined.withColumn("orphaned", isnotnull("prevailing_hash"))


def repair_reorganized_blocks(
    store: Store, headers: DataFrame, precision: Precision = WIDE
) -> Staged:
    """Delete events in orphaned blocks and refresh the views in a single commit.

    Events in blocks without a header are retained. Returns the orphaned blocks.
    """
    with store.transaction() as transaction:
        orphaned_blocks = find_orphaned_blocks(read_events(transaction), headers)
        rewrite_events(
            transaction,
            affected=lambda events: flag_orphans(events, orphaned_blocks).filter(
                "orphaned"
            ),
            change=lambda events: flag_orphans(events, orphaned_blocks).filter(
                "NOT orphaned"
            ),
        )
        write_views(transaction, precision, datetime.now(UTC))
        record_run(transaction, "repair", abandoned_blocks=orphaned_blocks.rows)
    logger.info("Deleted the events of %d abandoned blocks", orphaned_blocks.rows)
    return orphaned_blocks


def compute_reorg_impact(events: DataFrame, orphaned_blocks: Staged) -> DataFrame:
    """Return accounts whose balance, voting power or delegate differs without orphaned blocks."""

    def build_state_aggs(suffix: str, condition: Column) -> list[Column]:
        def mask_column(name: str) -> Column:
            return when(condition, col(name))

        return [
            zero_if_null(F.sum(mask_column("change"))).alias(f"balance_{suffix}"),
            zero_if_null(last_by_position(mask_column("voting_power"))).alias(
                f"power_{suffix}"
            ),
            last_by_position(mask_column("delegate")).alias(f"delegate_{suffix}"),
        ]

    column_pairs = [
        (f"{field}_before", f"{field}_after")
        for field in ("balance", "power", "delegate")
    ]
    return (
        flag_orphans(build_account_entries(events), orphaned_blocks)
        .groupBy("address")
        .agg(
            *build_state_aggs("before", lit(True)),
            *build_state_aggs("after", ~col("orphaned")),
        )
        .filter(
            " OR ".join(f"NOT {before} <=> {after}" for before, after in column_pairs)
        )
        .select("address", *(name for pair in column_pairs for name in pair))
    )


def recover_missed_logs(
    store: Store,
    raw_logs: DataFrame,
    contracts: Sequence[str],
    events: Sequence[EventDefinition] = CORE_EVENTS,
) -> DataFrame:
    """Backfill and return logs at or below the watermarks that are missing from the table.

    Incremental runs never rescan those blocks, so late-arriving logs stay missing until this job
    runs. The next indexing run fills in the timestamps and refreshes the views.
    """
    events_by_name = {event.name: event for event in events}
    with store.transaction() as transaction:
        per_contract = is_per_contract(transaction)
        contracts = [contract.lower() for contract in contracts]
        watermarks = compute_watermarks(
            read_events(transaction), contracts, events, per_contract
        )
        indexed_ranges = [
            LogRange(contract, events_by_name[name], NO_LOWER_BOUND, watermark)
            for (contract, name), watermark in watermarks.items()
        ]
        decoded_logs = decode_logs(select_logs(raw_logs, indexed_ranges), events)
        key = CONTRACT_EVENT_KEY if per_contract else EVENT_KEY
        missing_events, report = find_new_events(
            transaction, decoded_logs, key, LOG_PRIORITY
        )
        if report.inserted:
            append_events(transaction, missing_events, datetime.now(UTC))
        record_run(transaction, "recover", **asdict(report))
    return missing_events


def compact_events(store: Store, small_folder_bytes: int = 32 * 2**20) -> None:
    """Compact the small folders created by frequent loads, without changing event data."""
    with store.transaction() as transaction:
        small_folders = [
            folder
            for folder in transaction.folders(EVENTS)
            if get_total_size(store.spark, f"{store.root}/{EVENTS}/{folder}")
            < small_folder_bytes
        ]
        if small_folders:
            compacted = transaction.read_folders(
                EVENTS, small_folders
            ).repartitionByRange(*CHAIN_ORDER)
            write_events(transaction, compacted, instead_of=set(small_folders))
