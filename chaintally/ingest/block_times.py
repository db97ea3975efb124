"""Block timestamp backfill. Logs have no timestamp, so it is looked up once per block."""

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, lit

from chaintally.ingest.runs import record_run
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.running import accumulate, accumulate_backwards, last_non_null
from chaintally.operators.staging import Staged, stage
from chaintally.sources.event_table import (
    BLOCK_RANGE,
    read_events,
    get_cached_event_stat,
    cache_event_stat,
    rewrite_events,
)
from chaintally.sources.store import Snapshot, Store, Transaction

logger = logging.getLogger(__name__)

FAILED_BLOCKS = "failed_blocks"
# Cached flag indicating that FAILED_BLOCKS lists every block with a missing event timestamp.
MISSING_TIMESTAMPS_TRACKED = "untimed_are_listed"

# Adds ``block_timestamp`` and ``error`` to distinct blocks, as ``LogSource.block_times`` does.
TimestampLookup = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BackfillReport:
    """Counts of backfilled blocks and of failed blocks left for the next run to retry."""

    filled_blocks: int
    failed_blocks: int


def count_missing_timestamps_by_block(events: DataFrame) -> DataFrame:
    """Return the blocks with missing timestamps, with their affected and total event counts."""
    counts = events.groupBy("block_number").agg(
        expr("count_if(block_timestamp IS NULL) AS untimed_events"),
        expr("count(1) AS stored_events"),
    )
    return counts.filter("untimed_events > 0")


def with_block_times(events: DataFrame, times: Staged) -> DataFrame:
    """Set ``block_timestamp`` from ``times``. Unmatched events keep their existing value."""
    existing_timestamp = (
        "block_timestamp" if "block_timestamp" in events.columns else lit(None)
    )
    joined = _join_block_times(events, times)
    return joined.withColumn(
        "block_timestamp", coalesce("_found", existing_timestamp)
    ).drop("_found")


def _join_block_times(events: DataFrame, times: Staged) -> DataFrame:
    # Both sides are plain scans, so AQE splits skewed blocks if the lookup is too big to broadcast.
    timestamps = times.frame.selectExpr("block_number", "block_timestamp AS _found")
    return events.join(
        broadcast_if_small(timestamps, times.rows), "block_number", "left"
    )


def get_blocks_missing_timestamps(snapshot: Snapshot) -> DataFrame:
    """Return block numbers with missing timestamps. Skip the scan if the last writer tracked them."""
    if get_cached_event_stat(snapshot, MISSING_TIMESTAMPS_TRACKED):
        return snapshot.read(FAILED_BLOCKS).select("block_number")
    return (
        read_events(snapshot).filter("block_timestamp IS NULL").select("block_number")
    )


def fill_block_times(
    transaction: Transaction, fetch_timestamps: TimestampLookup, blocks: DataFrame
) -> tuple[Staged, BackfillReport]:
    """Set the timestamp on all stored rows of the given blocks, and record failed lookups.

    Only block ranges with a successful lookup are scanned. The fetched timestamps are returned so
    that new events can be appended with their timestamp, avoiding a second write.
    """
    lookup_results = stage(
        fetch_timestamps(blocks.distinct()),
        failed=count("error"),
        ranges=expr(f"collect_set(if(error IS NULL, {BLOCK_RANGE}, NULL))"),
        lowest=expr("min(if(error IS NULL, block_number, NULL))"),
    )
    report = BackfillReport(
        lookup_results.rows - lookup_results.measures["failed"],
        lookup_results.measures["failed"],
    )
    times = Staged(lookup_results.frame.filter("error IS NULL"), report.filled_blocks)

    def find_stale_events(events: DataFrame) -> DataFrame:
        needs_update = "_found IS NOT NULL AND NOT _found <=> block_timestamp"
        candidates = events.filter(
            col("block_number") >= lookup_results.measures["lowest"]
        )
        return _join_block_times(candidates, times).filter(needs_update)

    update_timestamps = partial(with_block_times, times=times)
    rewrite_events(
        transaction,
        find_stale_events,
        update_timestamps,
        lookup_results.measures["ranges"],
    )
    failed_blocks = lookup_results.frame.filter("error IS NOT NULL").select(
        "block_number", "error"
    )
    transaction.replace(FAILED_BLOCKS, failed_blocks)
    logger.info("Filled the times of %d blocks", report.filled_blocks)
    if report.failed_blocks:
        logger.warning(
            "%d blocks have no time yet; see %s", report.failed_blocks, FAILED_BLOCKS
        )
    return times, report


def backfill_block_times(
    store: Store, fetch_timestamps: TimestampLookup
) -> BackfillReport:
    """Backfill missing timestamps in a store's event table in a single commit."""
    with store.transaction() as transaction:
        _, report = fill_block_times(
            transaction, fetch_timestamps, get_blocks_missing_timestamps(transaction)
        )
        cache_event_stat(transaction, MISSING_TIMESTAMPS_TRACKED)
        record_run(transaction, "backfill", **asdict(report))
    return report


def classify_backfill_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each event's backfill outcome as filled, overwritten, failed or unchanged."""
    previous_timestamps = before.selectExpr("id", "block_timestamp AS earlier")
    return after.join(previous_timestamps, "id").selectExpr(
        "id",
        "block_number",
        "block_timestamp",
        """CASE WHEN block_timestamp IS NULL THEN 'failed'
                WHEN earlier IS NULL THEN 'filled'
                WHEN earlier != block_timestamp THEN 'overwritten'
                ELSE 'unchanged' END AS outcome""",
    )


def estimate_block_times(events: DataFrame, headers: DataFrame) -> DataFrame:
    """Interpolate missing timestamps from the nearest headers, for blocks without their own header.

    The surrounding headers give the lower and upper bounds. Blocks before the first header or after
    the last have only one bound and no estimate. Estimates are not persisted, so a later backfill
    still fetches the actual timestamp.
    """
    incomplete_blocks = (
        events.filter("block_timestamp IS NULL").select("block_number").distinct()
    )
    blocks = incomplete_blocks.join(
        headers.select("block_number", "block_timestamp"), "block_number", "full"
    )
    nearest_header = last_non_null(
        expr(
            "if(block_timestamp IS NULL, NULL, struct(block_number AS n, block_timestamp AS time))"
        )
    )
    blocks = accumulate(blocks, [], ["block_number"], below=nearest_header)
    blocks = accumulate_backwards(blocks, [], ["block_number"], above=nearest_header)
    return blocks.filter("block_timestamp IS NULL").selectExpr(
        "block_number",
        """below.time + (above.time - below.time) * (block_number - below.n) div (above.n - below.n)
           AS estimated_timestamp""",
        "below.time AS earliest_timestamp",
        "above.time AS latest_timestamp",
    )
