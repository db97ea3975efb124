"""Idempotent event loading: existing keys are skipped, so any load is safe to rerun."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lower

from chaintally.abi import EventDefinition
from chaintally.functions.hex_text import normalize_hash
from chaintally.ingest.decode import RAW_COLUMNS, get_rejected_logs
from chaintally.ingest.runs import record_run
from chaintally.ingest.validate import flag_invalid_events, validate_events
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.joins import broadcast_if_small, join_dimension
from chaintally.operators.keyed import first_per_key
from chaintally.operators.staging import Staged, stage, stage_splittable
from chaintally.sources.event_table import (
    append_events,
    create_event_table,
    has_events,
    read_events,
)
from chaintally.sources.json_logs import read_json_logs
from chaintally.sources.store import Snapshot, Store, Transaction

logger = logging.getLogger(__name__)

# The hash comes first because it is the most selective column, which speeds up sort comparisons.
EVENT_KEY = ("transaction_hash", "log_index", "event_type")
CONTRACT_EVENT_KEY = (*EVENT_KEY, "address")
# When logs share a key (e.g. after a reorg), the first in this sort order is loaded.
LOG_PRIORITY = ("block_number", "block_hash")

REJECTED_LOGS = "rejected_logs"
REJECTED_EVENTS = "rejected_events"
IMPORTED_LOGS = "raw_logs"
CORRUPT_LINES = "corrupt_lines"
# About 100 MB of logs, which a task can group and sort in memory.
LOGS_PER_TASK = 200_000


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load: input (including duplicates), inserted and rejected."""

    offered: int
    inserted: int
    rejected: int = 0

    def with_rejected(self, rejected: int) -> "LoadReport":
        """Return a copy that also counts rows quarantined before the load."""
        return LoadReport(
            self.offered + rejected, self.inserted, self.rejected + rejected
        )


def normalize_keys(events: DataFrame) -> DataFrame:
    """Normalize the key columns of stored events to match the format of incoming events."""
    return events.withColumns(
        {
            "transaction_hash": normalize_hash(col("transaction_hash")),
            "address": lower("address"),
        }
    )


def find_existing_events(
    stored_events: DataFrame, offered: Staged, key: Sequence[str]
) -> DataFrame:
    """Return the stored events whose key matches an incoming event.

    The keys of a small batch are broadcast, so a routine load never shuffles the event table.
    """
    incoming_keys = broadcast_if_small(offered.frame.select(*key), offered.rows)
    return normalize_keys(stored_events).join(incoming_keys, list(key), "left_semi")


def find_new_events(
    snapshot: Snapshot,
    offered: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    on_rejected: Callable[[DataFrame], int] | None = None,
) -> tuple[DataFrame, LoadReport]:
    """Return the first row by ``order_by`` for each key not yet stored, and a load report.

    If ``on_rejected`` is given, an input row may hold a ``rejected`` record instead of an event.
    The callback receives those records and their ``copies`` from the same scan, and must return
    the rejected row count.
    """
    if on_rejected:
        candidates, rejected_df = _deduplicate_and_split_rejected(
            offered, key, order_by
        )
        rejected_count = on_rejected(rejected_df)
    else:
        deduplicated = first_per_key(offered, key, order_by, count_as="_copies")
        candidates = stage(deduplicated, offered=F.sum("_copies"))
        rejected_count = 0
    new_events = candidates
    if candidates.rows and has_events(snapshot):
        existing_keys = find_existing_events(
            read_events(snapshot), candidates, key
        ).select(*key)
        new_events = stage(candidates.frame.join(existing_keys, list(key), "left_anti"))
    report = LoadReport(candidates.measures["offered"] or 0, new_events.rows)
    logger.info("%d of %d valid events are new", report.inserted, report.offered)
    return new_events.frame.drop("_copies"), report.with_rejected(rejected_count)


def _deduplicate_and_split_rejected(
    offered: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> tuple[Staged, DataFrame]:
    """Return the first event per key and, separately, the distinct ``rejected`` records."""
    deduplicated = first_per_key(
        offered, [*key, "rejected"], order_by, count_as="_copies"
    )
    staged = stage_splittable(
        deduplicated.withColumn("_valid", isnull("rejected")),
        "_valid",
        valid=count_if("_valid"),
        offered=expr("sum(if(_valid, _copies, 0))"),
    )
    valid_df = staged.frame.filter("_valid").drop("_valid", "rejected")
    rejected_df = staged.frame.filter("NOT _valid").selectExpr(
        "rejected.*", "_copies AS copies"
    )
    return Staged(valid_df, staged.measures["valid"], staged.measures), rejected_df


def quarantine(
    transaction: Transaction, table: str, rows: DataFrame, key: Sequence[str]
) -> int:
    """Append rows to a quarantine table, skipping keys that are already quarantined.

    Returns the total input row count, weighted by ``copies`` if that column is present.
    """
    transaction.create_if_absent(table, rows.schema)
    staged = stage(
        rows, copies=F.sum("copies") if "copies" in rows.columns else count("*")
    )
    if staged.rows:
        new_rows = staged.frame.join(transaction.read(table), list(key), "left_anti")
        transaction.append(table, new_rows.select(*rows.columns))
    staged.free()
    return staged.measures["copies"] or 0


def quarantine_logs(
    transaction: Transaction,
    logs: DataFrame,
    events: Sequence[EventDefinition],
    counted: bool = False,
) -> int:
    """Quarantine undecodable logs in full with their rejection reason, and return their count."""
    rejected_df = get_rejected_logs(logs, events, counted)
    return quarantine(
        transaction, REJECTED_LOGS, rejected_df, ["block_hash", "log_index"]
    )


def load_decoded(
    decoded_logs: DataFrame, store: Store, strict: bool = False
) -> LoadReport:
    """Append new, valid decoded logs in one transaction, keeping the earliest arrival per key.

    Invalid rows are quarantined. If ``strict``, they fail the load before anything is written.
    """
    valid_df, rejected_df = validate_events(decoded_logs, strict)
    with store.transaction() as transaction:
        create_event_table(transaction)
        (new_events, report), rejected_count = run_concurrently(
            store.spark,
            lambda: find_new_events(transaction, valid_df, EVENT_KEY, ["arrival_id"]),
            lambda: quarantine(
                transaction, REJECTED_EVENTS, rejected_df, ["batch_id", "arrival_id"]
            ),
        )
        if report.inserted:
            append_events(transaction, new_events, datetime.now(UTC))
        report = report.with_rejected(rejected_count)
        record_run(transaction, "load", **asdict(report))
    return report


def load_batches(decoded_logs: DataFrame, store: Store) -> DataFrame:
    """Load each batch atomically and return its row counts and commit status.

    The result is equivalent to loading the batches sequentially in ascending order. Whether a
    batch commits depends only on its own rows, so all batches are processed in a single pass.
    """
    flagged = flag_invalid_events(decoded_logs)
    count_exprs = [expr("count(1) AS offered"), expr("count(reason) AS invalid")]
    batch_stats = stage(flagged.groupBy("batch_id").agg(*count_exprs))
    accepted_df = join_dimension(
        flagged.drop("reason"), batch_stats, ["batch_id"]
    ).filter("invalid = 0")
    with store.transaction() as transaction:
        create_event_table(transaction)
        new_events, report = find_new_events(
            transaction, accepted_df, EVENT_KEY, ["batch_id", "arrival_id"]
        )
        if report.inserted:
            append_events(transaction, new_events, datetime.now(UTC))
    return batch_stats.frame.join(
        new_events.groupBy("batch_id").count(), "batch_id", "left"
    ).selectExpr(
        "batch_id",
        "offered",
        "invalid",
        "coalesce(count, 0) AS inserted",
        "invalid = 0 AS committed",
    )


def import_log_files(input_dir: str, store: Store) -> DataFrame:
    """Import a node's JSON log export into a typed, deduplicated log table and return it.

    Corrupt lines go to a separate table with their raw text. Both tables are replaced atomically.
    """
    parsed = read_json_logs(store.spark, input_dir)
    # Keep the source file name and raw text for corrupt lines only.
    source_exprs = [
        f"if(reason IS NULL, NULL, {name}) AS {name}" for name in ("file_name", "line")
    ]
    lines = stage(parsed.selectExpr(*RAW_COLUMNS, "reason", *source_exprs))
    count_expr = expr("count(1) AS copies")
    sort_cols = ("block_number", "log_index")
    num_partitions = max(
        lines.rows // LOGS_PER_TASK + 1, store.spark.sparkContext.defaultParallelism
    )
    # Duplicates share a sort key, so one range shuffle both orders the table and co-locates them.
    valid_df = lines.frame.filter("reason IS NULL").repartitionByRange(
        num_partitions, *sort_cols
    )
    logs = (
        valid_df.groupBy(*RAW_COLUMNS).agg(count_expr).sortWithinPartitions(*sort_cols)
    )
    corrupt_groups = lines.frame.filter("reason IS NOT NULL").groupBy(
        "file_name", "line", "reason"
    )
    with store.transaction() as transaction:
        transaction.replace(IMPORTED_LOGS, logs)
        transaction.replace(CORRUPT_LINES, corrupt_groups.agg(count_expr))
    lines.free()
    return store.snapshot().read(IMPORTED_LOGS)
