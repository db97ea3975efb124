"""The indexing pipeline: resume, fetch, decode, load, add block timestamps and publish the views.

A run commits twice: first the events, then the views. An interrupted run is safe to restart,
because uncommitted writes are invisible and committed work is skipped.

The events commit includes the watermark for each event type and the blocks with missing timestamps.
The views commit records which events the views reflect. A run with no new data therefore reads no
events and writes no views.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from functools import partial

from chaintally.abi import CORE_EVENTS, EventDefinition
from chaintally.filesystem import scratch_scope
from chaintally.functions.amounts import WIDE, Precision
from chaintally.ingest.block_times import (
    MISSING_TIMESTAMPS_TRACKED,
    BackfillReport,
    fill_block_times,
    get_blocks_missing_timestamps,
    with_block_times,
)
from chaintally.ingest.decode import decode_logs
from chaintally.ingest.load import (
    CONTRACT_EVENT_KEY,
    EVENT_KEY,
    LOG_PRIORITY,
    LoadReport,
    find_new_events,
    quarantine_logs,
)
from chaintally.ingest.progress import (
    get_watermarks,
    get_pending_ranges,
    save_watermarks,
    compute_watermarks,
)
from chaintally.ingest.runs import record_run
from chaintally.ledger.views import refresh_views, views_are_current
from chaintally.operators.concurrent import run_concurrently
from chaintally.sources.event_table import (
    MANY_TOKENS,
    append_events,
    create_event_table,
    set_table_scope,
    is_per_contract,
    cache_event_stat,
)
from chaintally.sources.logs import LogSource, Token
from chaintally.sources.store import Store


@dataclass(frozen=True)
class IndexReport:
    """Summary of an indexing run: the head block it read up to and its load and backfill results."""

    head: int | None
    load: LoadReport
    backfill: BackfillReport


def index_token(
    contract: str,
    start_block: int,
    source: LogSource,
    target: Store,
    events: Sequence[EventDefinition] = CORE_EVENTS,
    precision: Precision = WIDE,
) -> IndexReport:
    """Index one token up to the source's head block, creating the index on the first run."""
    token = Token(contract.lower(), start_block)
    return _run_indexer([token], token.contract, source, target, events, precision)


def index_tokens(
    tokens: Sequence[Token],
    source: LogSource,
    target: Store,
    events: Sequence[EventDefinition] = CORE_EVENTS,
    precision: Precision = WIDE,
) -> IndexReport:
    """Index multiple tokens in one pass, into a shared event table and views also keyed by contract."""
    tokens = [Token(token.contract.lower(), token.start_block) for token in tokens]
    return _run_indexer(tokens, MANY_TOKENS, source, target, events, precision)


def _run_indexer(
    tokens: Sequence[Token],
    table_scope: str,
    source: LogSource,
    store: Store,
    events: Sequence[EventDefinition],
    precision: Precision,
) -> IndexReport:
    started_at = datetime.now(UTC)
    head = source.head()
    with scratch_scope(store.spark), store.transaction() as transaction:
        create_event_table(transaction)
        set_table_scope(transaction, table_scope)
        per_contract = is_per_contract(transaction)
        contracts = [token.contract for token in tokens]
        watermarks = get_watermarks(transaction, contracts, events)

        logs = source.logs(get_pending_ranges(tokens, events, watermarks, head))
        dedup_key = CONTRACT_EVENT_KEY if per_contract else EVENT_KEY
        decoded_logs = decode_logs(logs, events, keep_rejected=True)
        quarantine = partial(quarantine_logs, transaction, events=events, counted=True)
        new_events, load_report = find_new_events(
            transaction, decoded_logs, dedup_key, LOG_PRIORITY, quarantine
        )
        incomplete_blocks = get_blocks_missing_timestamps(transaction).union(
            new_events.select("block_number")
        )
        times, backfill_report = fill_block_times(
            transaction, source.block_times, incomplete_blocks
        )
        if load_report.inserted:
            _, new_watermarks = run_concurrently(
                store.spark,
                lambda: append_events(
                    transaction, with_block_times(new_events, times), started_at
                ),
                lambda: compute_watermarks(new_events, contracts, events, per_contract),
            )
            watermarks |= new_watermarks
        save_watermarks(transaction, contracts, events, watermarks)
        cache_event_stat(transaction, MISSING_TIMESTAMPS_TRACKED)
        record_run(
            transaction, "index", **asdict(load_report), **asdict(backfill_report)
        )
    if not views_are_current(store.snapshot()):
        refresh_views(store, precision, started_at)
    return IndexReport(head, load_report, backfill_report)
