"""Streaming ingestion of raw logs into the event table, at a cost proportional to the batch size.

For each event key, the streaming state holds the highest-priority position seen and the block
ranges the key appeared in. New keys and plain duplicates are thus resolved without reading the
table. Only a log that supersedes an earlier one triggers a read, limited to its key's block ranges.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    current_timestamp,
    explode,
    expr,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from chaintally.abi import CORE_EVENTS, EventDefinition
from chaintally.ingest.block_times import TimestampLookup, with_block_times
from chaintally.ingest.decode import RAW_COLUMNS, validate_logs, decode_logs
from chaintally.ingest.load import (
    CONTRACT_EVENT_KEY,
    LOG_PRIORITY,
    REJECTED_LOGS,
    quarantine_logs,
    find_existing_events,
)
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.keyed import first_per_key, union_by_name
from chaintally.operators.small import collect_small
from chaintally.operators.staging import Staged, stage, stage_splittable
from chaintally.sources.event_table import (
    BLOCK_RANGE,
    MANY_TOKENS,
    append_events,
    create_event_table,
    set_table_scope,
    last_event_id,
    read_block_ranges,
    rewrite_events,
)
from chaintally.sources.logs import NO_UPPER_BOUND, Token, select_logs, token_ranges
from chaintally.sources.store import Store, Transaction
from chaintally.streaming.sink import state_on_disk, write_batches

_DEDUP_KEY = list(CONTRACT_EVENT_KEY)
_LOADING_STREAM_KEY = "loading_stream"
# The last event id assigned by the stream. No longer updated once another job appends an event.
_LAST_STREAMED_ID_KEY = "last_streamed_event_id"


@dataclass(frozen=True)
class ReconciledBatch:
    """A batch's events to insert (``winners``) and the stored ones they replace (``displaced``)."""

    winners: Staged
    displaced: Staged


def ingest_logs(
    raw_logs: DataFrame,
    tokens: Sequence[Token],
    timestamp_lookup: TimestampLookup,
    store: Store,
    events: Sequence[EventDefinition] = CORE_EVENTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start ingesting the tokens' logs, with block timestamps, into one event table.

    Logs are deduplicated however late they arrive. For each key, the table keeps the same log as a
    batch run would: a log from an earlier block replaces the stored one.
    """
    prepare_table(store, "ingest")

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch = stage_batch(batch_df)
        new_events = reconcile_batch(transaction, batch, events).winners
        if new_events.rows:
            # This predicate is pushed down to the header scan, which skips the rest of the chain.
            in_batch_range = col("block_number").between(*batch.measures["blocks"])
            blocks = (
                new_events.frame.select("block_number")
                .filter(in_batch_range)
                .distinct()
            )
            store_winners(transaction, new_events, stage(timestamp_lookup(blocks)))

    tracked_logs = track_keys(raw_logs, tokens, events)
    with state_on_disk(store.spark):
        return write_batches(
            tracked_logs, store, "ingest", process_batch, "update", trigger_interval
        )


def prepare_table(store: Store, stream_name: str) -> None:
    """Create the event table and bind it to the single stream whose state tracks its keys."""
    with store.transaction() as setup:
        create_event_table(setup)
        set_table_scope(setup, MANY_TOKENS)
        if (
            owner := setup.marks.setdefault(_LOADING_STREAM_KEY, stream_name)
        ) != stream_name:
            raise ValueError(
                f"{store.root} is loaded by the stream {owner}, not by {stream_name}."
            )


def track_keys(
    raw_logs: DataFrame, tokens: Sequence[Token], events: Sequence[EventDefinition]
) -> DataFrame:
    """Return a stream with one row per selected ``log`` and one per ``returning`` event key.

    A ``returning`` key is one that also appeared in an earlier batch. Its row holds its
    highest-priority position and the block ``ranges`` it appeared in. ``kind`` tags a log as
    ``sound`` (valid) or ``rejected``, and a key as ``improved`` (this batch has a higher-priority
    log) or ``repeated``. Payloads are never kept in state.
    """
    selected_logs = select_logs(raw_logs, token_ranges(tokens, NO_UPPER_BOUND, events))
    # In a stream this is the micro-batch timestamp, which stays the same when a batch is replayed.
    batch_timestamp = current_timestamp()
    occurrences = (
        decode_logs(selected_logs, events)
        .drop("args")
        .withColumn("batch", batch_timestamp)
    )
    key_state = occurrences.groupBy(*_DEDUP_KEY).agg(
        F.min(struct(*LOG_PRIORITY, "batch")).alias("best"),
        expr("min(batch) != max(batch) AS returns"),
        expr(f"collect_set({BLOCK_RANGE}) AS ranges"),
    )
    duplicate_keys = key_state.filter("returns").select(
        when(col("best.batch") == batch_timestamp, "improved")
        .otherwise("repeated")
        .alias("kind"),
        struct(*_DEDUP_KEY, *(f"best.{name}" for name in LOG_PRIORITY), "ranges").alias(
            "returning"
        ),
    )
    logs = validate_logs(selected_logs, events).select(
        expr("if(reason IS NULL, 'sound', 'rejected') AS kind"),
        struct(*RAW_COLUMNS).alias("log"),
    )
    return union_by_name(logs, duplicate_keys)


def stage_batch(batch_df: DataFrame) -> Staged:
    """Materialize a ``track_keys`` micro-batch once, which also updates the streaming state.

    Rows are partitioned by ``kind``, so rare kinds can be read without scanning the common ones.
    """
    rare_kinds = ("rejected", "improved", "repeated")
    counts = {kind: count_if(col("kind") == kind) for kind in rare_kinds}
    block_bounds = array(F.min("log.block_number"), F.max("log.block_number"))
    return stage_splittable(batch_df, "kind", blocks=block_bounds, **counts)


def reconcile_batch(
    transaction: Transaction,
    batch: Staged,
    events: Sequence[EventDefinition],
    read_by: Sequence[str] = (),
) -> ReconciledBatch:
    """Deduplicate a batch, quarantine its undecodable logs and delete superseded stored events.

    ``read_by`` lists low-cardinality columns on which the caller will filter the events to insert.
    """
    valid_logs, rejected_logs = (
        _select_kind(batch, kind, "log") for kind in ("sound", "rejected")
    )
    jobs = [
        lambda: _resolve_key_conflicts(
            transaction, batch, decode_logs(valid_logs, events), read_by
        )
    ]
    if batch.measures["rejected"] or REJECTED_LOGS not in transaction:
        jobs.append(lambda: quarantine_logs(transaction, rejected_logs, events))
    return run_concurrently(transaction.store.spark, *jobs)[0]


def store_winners(transaction: Transaction, winners: Staged, times: Staged) -> None:
    """Append the events accepted by ``reconcile_batch``, with their block timestamps."""
    is_sole_writer = _has_only_streamed_events(transaction)
    append_events(
        transaction, with_block_times(winners.frame, times), datetime.now(UTC)
    )
    if is_sole_writer:
        transaction.marks[_LAST_STREAMED_ID_KEY] = last_event_id(transaction)


def _select_kind(batch: Staged, kind: str, struct_col: str) -> DataFrame:
    return batch.frame.filter(col("kind") == kind).select(f"{struct_col}.*")


def _has_only_streamed_events(transaction: Transaction) -> bool:
    return transaction.marks.get(_LAST_STREAMED_ID_KEY, 0) == last_event_id(transaction)


def _resolve_key_conflicts(
    transaction: Transaction, batch: Staged, offered: DataFrame, read_by: Sequence[str]
) -> ReconciledBatch:
    deduplicated = first_per_key(offered, _DEDUP_KEY, LOG_PRIORITY)
    if batch.measures["repeated"]:
        deduplicated = deduplicated.join(
            _select_kind(batch, "repeated", "returning"), _DEDUP_KEY, "left_anti"
        )
    candidates = (
        stage_splittable(deduplicated, *read_by) if read_by else stage(deduplicated)
    )
    if not _has_only_streamed_events(transaction):
        # The state does not track events written by other jobs, so check every key in every range.
        to_check, ranges = candidates, None
    elif batch.measures["improved"]:
        to_check = Staged(
            _select_kind(batch, "improved", "returning"), batch.measures["improved"]
        )
        ranges_df = to_check.frame.select(explode("ranges")).distinct().coalesce(1)
        ranges = [
            block_range for (block_range,) in collect_small(ranges_df, "block ranges")
        ]
    else:
        return ReconciledBatch(
            candidates, Staged(read_block_ranges(transaction, []), 0)
        )

    events_with_paths = read_block_ranges(transaction, ranges).select(
        "*", "_metadata.file_path"
    )
    existing = find_existing_events(events_with_paths, to_check, _DEDUP_KEY)
    incoming = to_check.frame.select(*_DEDUP_KEY, *LOG_PRIORITY)
    joined = incoming.join(
        existing.select(*_DEDUP_KEY, struct("*").alias("rival")), _DEDUP_KEY
    )
    has_priority = struct(*LOG_PRIORITY) < struct(
        *(f"rival.{name}" for name in LOG_PRIORITY)
    )
    conflicts = stage(
        joined.withColumn("won", has_priority),
        won=count_if("won"),
        ranges=expr(f"collect_set(if(won, rival.{BLOCK_RANGE}, NULL))"),
    )
    superseded_with_paths = conflicts.frame.filter("won").select("rival.*")
    superseded = Staged(
        superseded_with_paths.drop("file_path"), conflicts.measures["won"]
    )
    superseded_ids = broadcast_if_small(superseded.frame.select("id"), superseded.rows)
    rewrite_events(
        transaction,
        # The conflict join already identified the affected files, so skip a second table scan.
        affected=lambda _: superseded_with_paths.selectExpr(
            "struct(file_path) AS _metadata"
        ),
        change=lambda stored: stored.join(superseded_ids, "id", "left_anti"),
        ranges=conflicts.measures["ranges"],
    )
    if superseded.rows == conflicts.rows:
        return ReconciledBatch(candidates, superseded)
    duplicate_keys = conflicts.frame.filter("NOT won").select(*_DEDUP_KEY)
    keys_to_drop = broadcast_if_small(duplicate_keys, conflicts.rows - superseded.rows)
    return ReconciledBatch(
        stage(candidates.frame.join(keys_to_drop, _DEDUP_KEY, "left_anti")), superseded
    )
