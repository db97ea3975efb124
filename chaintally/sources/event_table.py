"""A store's event table: the base table that every view is derived from.

Files are partitioned by block range and sorted by event type and block, so that filters on type and
range prune most partitions and row groups.
"""

import hashlib
from collections.abc import Callable, Collection
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr, lit, lower, substring_index
from pyspark.sql.types import StructType

from chaintally.operators.ordering import with_increasing_id
from chaintally.sources import schemas
from chaintally.sources.store import Snapshot, Store, Transaction

EVENTS = "events"
BLOCKS_PER_PARTITION = 1_000_000
BLOCK_RANGE = f"block_number div {BLOCKS_PER_PARTITION}"
MANY_TOKENS = "many tokens"

_LAST_ID_KEY = "last_event_id"
_SCOPE_KEY = "subject"
_LOAD_ORDER = (
    "block_number",
    "log_index",
    "block_hash",
    "transaction_hash",
    "event_type",
    "address",
)


def read_events(
    snapshot: Snapshot,
    event_type: str | None = None,
    contract: str | None = None,
    from_block: int | None = None,
    to_block: int | None = None,
) -> DataFrame:
    """Read the stored events, optionally filtered by event type, contract and block range."""
    events = snapshot.read(EVENTS)
    if event_type is not None:
        events = events.filter(col("event_type") == event_type)
    if contract is not None:
        events = events.filter(lower("address") == contract.lower())
    for comparison, block in ((">=", from_block), ("<=", to_block)):
        if block is not None:
            events = events.filter(
                f"block_number {comparison} {block:d}"
                f" AND block_range {comparison} {block:d} div {BLOCKS_PER_PARTITION}"
            )
    return events.drop("block_range")


def read_block_ranges(snapshot: Snapshot, ranges: Collection[int] | None) -> DataFrame:
    """Read the given ``BLOCK_RANGE`` partitions (all if None) without listing other folders."""
    return snapshot.read_folders(EVENTS, snapshot.folders(EVENTS, ranges)).drop(
        "block_range"
    )


def has_events(snapshot: Snapshot) -> bool:
    """Return whether the event table exists and is non-empty, without scanning it."""
    return bool(snapshot.folders(EVENTS))


def cache_event_stat(transaction: Transaction, name: str, value: Any = True) -> None:
    """Cache a statistic for the current events so that later jobs can skip a scan."""
    transaction.marks[name] = {"events": _fingerprint(transaction), "fact": value}


def get_cached_event_stat(snapshot: Snapshot, name: str) -> Any:
    """Return a cached statistic, or None if it is missing or the events have since changed."""
    entry = snapshot.marks.get(name)
    return (
        entry["fact"] if entry and entry["events"] == _fingerprint(snapshot) else None
    )


def _fingerprint(snapshot: Snapshot) -> str:
    return hashlib.sha256("\n".join(snapshot.folders(EVENTS)).encode()).hexdigest()


def last_event_id(snapshot: Snapshot) -> int:
    """Return the highest event ID ever stored. IDs of deleted events are not reused."""
    return snapshot.marks.get(_LAST_ID_KEY, 0)


def is_per_contract(snapshot: Snapshot) -> bool:
    """Return whether the table is multi-token, meaning keys and views include the contract."""
    return snapshot.marks.get(_SCOPE_KEY) == MANY_TOKENS


def set_table_scope(transaction: Transaction, scope: str) -> None:
    """Scope the table to one contract or to ``MANY_TOKENS``, so that ledgers are never mixed."""
    if transaction.marks.setdefault(_SCOPE_KEY, scope) != scope:
        stored_scope = transaction.marks[_SCOPE_KEY]
        raise ValueError(
            f"{transaction.store.root} is an index of {stored_scope}, not of {scope}."
        )


def create_event_table(transaction: Transaction) -> None:
    """Create an empty event table if it does not exist."""
    transaction.create_if_absent(
        EVENTS, StructType.fromDDL(f"{schemas.EVENTS}, block_range long")
    )


def copy_events(events: DataFrame, store: Store) -> Store:
    """Initialize the event table from existing rows, preserving IDs. No-op if the table exists."""
    with store.transaction() as transaction:
        if EVENTS not in transaction:
            write_events(transaction, events)
    return store


def append_events(
    transaction: Transaction, events: DataFrame, loaded_at: datetime
) -> None:
    """Append events with one load timestamp and new IDs that increase in chain order, with gaps."""
    if "block_timestamp" not in events.columns:
        events = events.withColumn("block_timestamp", lit(None).cast("long"))
    events_with_ids = with_increasing_id(events, _LOAD_ORDER, "id").withColumns(
        {
            "id": col("id") + (last_event_id(transaction) + 1),
            "created_at": lit(loaded_at),
        }
    )
    write_events(transaction, events_with_ids)


def rewrite_events(
    transaction: Transaction,
    affected: Callable[[DataFrame], DataFrame],
    change: Callable[[DataFrame], DataFrame],
    ranges: Collection[int] | None = None,
) -> None:
    """Update or delete events, rewriting only the folders with rows matched by ``affected``.

    ``change`` receives all rows in those folders and returns their replacements. If ``ranges``
    is given, only those block range partitions are scanned.
    """
    if not (candidate_folders := transaction.folders(EVENTS, ranges)):
        return
    matches = affected(
        transaction.read_folders(EVENTS, candidate_folders).select("*", "_metadata")
    )
    # Parsing a path costs more than reading a row, so deduplicate the file paths first.
    files = matches.select("_metadata.file_path").distinct()
    folder_col = substring_index(substring_index("file_path", "/", -3), "/", 2)
    if folders := {name for (name,) in files.select(folder_col).collect()}:
        write_events(
            transaction, change(transaction.read_folders(EVENTS, folders)), folders
        )


def write_events(
    transaction: Transaction, events: DataFrame, instead_of: Collection[str] = ()
) -> None:
    """Write full-schema rows unchanged, using the table's partitioning and sort order."""
    create_event_table(transaction)
    metrics = Observation()
    sorted_events = (
        events.select(*StructType.fromDDL(schemas.EVENTS).names)
        .withColumn("block_range", expr(BLOCK_RANGE))
        .observe(metrics, expr("coalesce(max(id), 0) AS last_id"))
        .sortWithinPartitions("block_range", "event_type", "block_number", "log_index")
    )
    transaction.append(EVENTS, sorted_events, ["block_range"], instead_of)
    transaction.marks[_LAST_ID_KEY] = max(
        last_event_id(transaction), metrics.get["last_id"]
    )
