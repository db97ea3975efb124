"""A single streaming query from logs and headers to the event table and the three live tables.

Each batch is one commit, so the event table and the live tables are always consistent.

Sums can be retracted, but the latest delegation cannot without knowing the previous one. The live
tables are therefore aggregated from summaries of each account's events per block range. New events
are merged into their summaries. So are vote events with a backfilled timestamp, since they sort
after their null-timestamp versions. When an event is deleted, its summaries are recomputed from
that block range alone.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, lower
from pyspark.sql.streaming import StreamingQuery

from chaintally.abi import CORE_EVENTS, TRANSFER, EventDefinition
from chaintally.functions.amounts import WIDE
from chaintally.ingest.block_times import (
    MISSING_TIMESTAMPS_TRACKED,
    TimestampLookup,
    fill_block_times,
    get_blocks_missing_timestamps,
    with_block_times,
)
from chaintally.ledger.events import (
    parse_delegation_changes,
    to_double_entries,
    parse_power_changes,
    transfers,
)
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.keyed import full_outer_join, union_by_name
from chaintally.operators.staging import Staged, stage, stage_splittable
from chaintally.sources.event_table import (
    BLOCK_RANGE,
    read_block_ranges,
    get_cached_event_stat,
    cache_event_stat,
)
from chaintally.sources.logs import Token, header_times
from chaintally.sources.store import Snapshot, Store, Transaction
from chaintally.streaming import ingest
from chaintally.streaming.sink import state_on_disk, write_batches

HEADERS = "block_times"
SUMMARIES = "account_summaries"
LIVE_BALANCES = "live_token_balances"
LIVE_POWER = "live_delegate_power"
LIVE_DELEGATIONS = "live_delegations"

_ACCOUNT_KEY = ["contract", "address"]
_SUMMARY_KEY = [*_ACCOUNT_KEY, "block_range"]
_SUMMARIZED_STAT = "summarized"
# Ids follow arrival order here, so the block hash is the tie-breaker between forks instead.
_POSITION_COLUMNS = (
    "block_number, log_index, block_hash, transaction_hash, block_timestamp"
)


def update_index(
    raw_logs: DataFrame,
    headers: DataFrame,
    tokens: Sequence[Token],
    store: Store,
    events: Sequence[EventDefinition] = CORE_EVENTS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start indexing the log and block header streams, either of which may lag the other.

    Blocks whose header has not arrived are listed in ``failed_blocks`` and retried in each batch.
    """
    ingest.prepare_table(store, "index")
    with store.transaction() as setup:
        if SUMMARIES not in setup:
            _rebuild_summaries(setup)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        if not get_cached_event_stat(transaction, _SUMMARIZED_STAT):
            _rebuild_summaries(transaction)
        pending_blocks = get_blocks_missing_timestamps(transaction)
        batch = ingest.stage_batch(batch_df)
        new_headers = batch.frame.filter("kind = 'header'").select("header.*")
        reconciled, _ = run_concurrently(
            store.spark,
            lambda: ingest.reconcile_batch(
                transaction, batch, events, read_by=["event_type"]
            ),
            lambda: transaction.upsert(
                HEADERS, _deduplicate_headers(new_headers), ["block_number"]
            ),
        )
        blocks_to_fill = pending_blocks.union(_event_blocks(reconciled.winners.frame))
        before_backfill = transaction.so_far()
        times, _ = fill_block_times(
            transaction, _stored_time_lookup(transaction), blocks_to_fill
        )
        incoming = reconciled.winners.frame
        invalidated = reconciled.displaced.frame
        if backfilled := _backfilled_vote_events(
            before_backfill, pending_blocks, times
        ):
            incoming = union_by_name(incoming, backfilled.frame)
            if backfilled.measures["had_time"]:
                # A corrected timestamp may be earlier than the old one, which a merge would keep.
                invalidated = union_by_name(
                    invalidated, backfilled.frame.filter("block_timestamp IS NOT NULL")
                )
        entries = _merge_summaries(transaction, incoming, times, invalidated)
        writes = (
            []
            if entries is None
            else [partial(_publish_accounts, transaction, entries)]
        )
        if reconciled.winners.rows:
            writes.append(
                partial(ingest.store_winners, transaction, reconciled.winners, times)
            )
        if writes:
            run_concurrently(store.spark, *writes)
        cache_event_stat(transaction, MISSING_TIMESTAMPS_TRACKED)
        cache_event_stat(transaction, _SUMMARIZED_STAT)

    tagged_headers = headers.selectExpr(
        "'header' AS kind", "struct(block_number, block_timestamp) AS header"
    )
    combined_stream = union_by_name(
        ingest.track_keys(raw_logs, tokens, events), tagged_headers
    )
    with state_on_disk(store.spark):
        return write_batches(
            combined_stream, store, "index", process_batch, "update", trigger_interval
        )


def live_accounts(snapshot: Snapshot) -> DataFrame:
    """Full outer join the live tables into one row per contract and address."""
    delegations = snapshot.read(LIVE_DELEGATIONS).selectExpr(
        "contract",
        "delegator AS address",
        "delegate",
        "delegated_timestamp",
        "delegator_balance",
    )
    power = snapshot.read(LIVE_POWER).selectExpr(
        "contract",
        "delegate_address AS address",
        "voting_power",
        "block_timestamp AS power_timestamp",
    )
    tables = [snapshot.read(LIVE_BALANCES), delegations, power]
    accounts = full_outer_join(tables, _move_contract_last(_ACCOUNT_KEY))
    return accounts.select(*_ACCOUNT_KEY, *accounts.columns[len(_ACCOUNT_KEY) :])


def _move_contract_last(key: Sequence[str]) -> list[str]:
    """Move ``contract`` last: sort-based grouping is slow with a low-cardinality first column."""
    return sorted(key, key=lambda name: name == "contract")


def _deduplicate_headers(headers: DataFrame) -> DataFrame:
    return headers.groupBy("block_number").agg(
        F.min("block_timestamp").alias("block_timestamp")
    )


def _event_blocks(events: DataFrame) -> DataFrame:
    """Return the distinct block numbers of the events.

    They are never null in selected logs, but the explicit filter lets all joins reuse one scan.
    """
    return events.select("block_number").filter("block_number IS NOT NULL").distinct()


def _stored_time_lookup(snapshot: Snapshot) -> TimestampLookup:
    return lambda blocks: header_times(blocks, snapshot.read(HEADERS, only=blocks))


def _backfilled_vote_events(
    snapshot: Snapshot, pending_blocks: DataFrame, times: Staged
) -> Staged | None:
    """Return the stored events of newly backfilled blocks, or None if no block was backfilled.

    Transfers are excluded because the summaries do not keep their timestamps.
    """
    filled_blocks = stage(
        times.frame.join(pending_blocks, "block_number", "left_semi").select(
            "block_number"
        ),
        ranges=expr(f"collect_set({BLOCK_RANGE})"),
    )
    if not filled_blocks.rows:
        return None
    range_events = read_block_ranges(snapshot, filled_blocks.measures["ranges"])
    blocks = broadcast_if_small(filled_blocks.frame, filled_blocks.rows)
    vote_events = range_events.filter(col("event_type") != TRANSFER.name).join(
        blocks, "block_number"
    )
    return stage_splittable(
        vote_events, "event_type", had_time=count("block_timestamp")
    )


def _merge_summaries(
    transaction: Transaction, incoming: DataFrame, times: Staged, invalidated: DataFrame
) -> DataFrame | None:
    """Return all summary entries for the accounts a batch affects, or None if there are none.

    ``incoming`` holds new events and vote events with a new timestamp. The summaries of
    ``invalidated`` events are recomputed.
    """
    without_timestamps = incoming.withColumns(
        {"id": lit(None), "block_timestamp": expr("bigint(NULL)")}
    )
    stale_markers = _build_summary_entries(invalidated).selectExpr(
        *_SUMMARY_KEY, "true AS stale"
    )
    updates = stage(
        union_by_name(_build_summary_entries(without_timestamps, times), stale_markers),
        stale=count("stale"),
        ranges=expr("collect_set(if(stale, block_range, NULL))"),
        contracts=expr("collect_set(if(stale, contract, NULL))"),
    )
    if not updates.rows:
        return None
    accounts = broadcast_if_small(
        updates.frame.select(*_ACCOUNT_KEY).distinct(), updates.rows
    )
    entry_dfs = [updates.frame, transaction.read(SUMMARIES, only=accounts)]
    if updates.measures["stale"]:
        keys = updates.frame.filter("stale").select(*_SUMMARY_KEY).distinct()
        stale_keys = broadcast_if_small(keys, updates.measures["stale"])
        range_events = read_block_ranges(transaction, updates.measures["ranges"])
        recomputed = _build_summary_entries(
            range_events.filter(lower("address").isin(updates.measures["contracts"]))
        )
        entry_dfs[1] = entry_dfs[1].join(stale_keys, _SUMMARY_KEY, "left_anti")
        entry_dfs.append(recomputed.join(stale_keys, _SUMMARY_KEY, "left_semi"))
    return union_by_name(*entry_dfs)


def _rebuild_summaries(transaction: Transaction) -> None:
    """Rebuild all summaries from the event table, on first run or after another job modifies it."""
    entries = _build_summary_entries(read_block_ranges(transaction, None)).withColumn(
        "stale", lit(False)
    )
    if SUMMARIES in transaction:
        stale_markers = transaction.read(SUMMARIES).selectExpr(
            *_SUMMARY_KEY, "true AS stale"
        )
        entries = union_by_name(entries, stale_markers)
    _publish_accounts(transaction, entries)
    cache_event_stat(transaction, _SUMMARIZED_STAT)


def _publish_accounts(transaction: Transaction, entries: DataFrame) -> None:
    """Upsert the summaries and live table rows, given the complete entries of each account.

    Only accounts with a ``stale`` entry can have rows to delete, so only they get tombstones.
    """
    summaries = stage(_aggregate_entries(entries, _SUMMARY_KEY)).frame
    accounts = stage(
        _aggregate_entries(summaries, _ACCOUNT_KEY).withColumn(
            "balance", WIDE.text("change")
        )
    ).frame
    balances = accounts.filter("balance IS NOT NULL OR stale").selectExpr(
        *_ACCOUNT_KEY, "balance AS current_balance", "last_block AS latest_block_number"
    )
    power = accounts.filter("power.voting_power IS NOT NULL OR stale").selectExpr(
        "contract",
        "address AS delegate_address",
        "power.voting_power",
        "power.block_number",
        "power.block_timestamp",
        "power.log_index",
    )
    delegations = accounts.filter(
        "delegation.delegate IS NOT NULL OR stale"
    ).selectExpr(
        "contract",
        "address AS delegator",
        "coalesce(balance, '0') AS delegator_balance",
        "delegation.delegate",
        "delegation.prior_delegate",
        "delegation.block_timestamp AS delegated_timestamp",
    )

    def make_upsert(
        table: str, df: DataFrame, num_key_cols: int, required_expr: str
    ) -> Callable[[], None]:
        key = _move_contract_last(df.columns[:num_key_cols])
        return partial(
            transaction.upsert, table, df, key, where=f"{required_expr} IS NOT NULL"
        )

    any_event_block = (
        "coalesce(last_block, power.block_number, delegation.block_number)"
    )
    run_concurrently(
        transaction.store.spark,
        make_upsert(SUMMARIES, summaries.drop("stale"), 3, any_event_block),
        make_upsert(LIVE_BALANCES, balances, 2, "current_balance"),
        make_upsert(LIVE_POWER, power, 2, "voting_power"),
        make_upsert(LIVE_DELEGATIONS, delegations, 2, "delegate"),
    )


def _build_summary_entries(events: DataFrame, times: Staged | None = None) -> DataFrame:
    """Convert events to per-account summary entries. Only vote events need ``times``."""
    vote_events = with_block_times(events, times) if times else events
    common_cols = ("contract", f"{BLOCK_RANGE} AS block_range")
    return union_by_name(
        to_double_entries(transfers(events, WIDE), WIDE).selectExpr(
            *common_cols, "address", "change", "block_number AS last_block"
        ),
        parse_power_changes(vote_events, as_text=True).selectExpr(
            *common_cols,
            "delegate_address AS address",
            f"struct({_POSITION_COLUMNS}, voting_power) AS power",
        ),
        parse_delegation_changes(vote_events).selectExpr(
            *common_cols,
            "delegator AS address",
            f"struct({_POSITION_COLUMNS}, delegate, prior_delegate) AS delegation",
        ),
    )


def _aggregate_entries(entries: DataFrame, key: Sequence[str]) -> DataFrame:
    max_aggs = [
        F.max(name).alias(name)
        for name in ("last_block", "power", "delegation", "stale")
    ]
    net_change = WIDE.sum(col("change")).alias("change")
    aggregated = entries.groupBy(*_move_contract_last(key)).agg(net_change, *max_aggs)
    return aggregated.select(*key, *aggregated.columns[len(key) :])
