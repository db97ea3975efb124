"""Append-only alert streams."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from chaintally.functions.amounts import TOKEN_DECIMALS, cast_decimals_to_string
from chaintally.functions.dates import SECONDS_PER_DAY
from chaintally.functions.hex_text import normalize_hash
from chaintally.ledger.events import (
    parse_delegation_changes,
    parse_power_changes,
    transfers,
)
from chaintally.operators.concurrent import run_concurrently
from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import stage
from chaintally.sources.store import Store, Transaction
from chaintally.streaming.sink import write_batches

# Time buckets per partition of the join history table. Each partition is sorted by bucket.
_BUCKETS_PER_FOLDER = 64


def power_alerts(
    events: DataFrame, min_change: int = 1_000 * 10**TOKEN_DECIMALS
) -> DataFrame:
    """Return deduplicated voting power changes of at least ``min_change`` and at least 50%."""
    abs_change = expr(
        "greatest(previous_power, voting_power) - least(previous_power, voting_power)"
    )
    alerts = (
        parse_power_changes(events)
        .filter(
            (abs_change >= Decimal(min_change))
            & (abs_change * 2 >= col("previous_power"))
        )
        .withColumn("transaction_hash", normalize_hash(col("transaction_hash")))
    )
    dedup_key = [
        "transaction_hash",
        "log_index",
        "delegate_address",
        "previous_power",
        "voting_power",
    ]
    return cast_decimals_to_string(alerts.select(*dedup_key)).dropDuplicates()


def start_delegation_alerts(
    events: DataFrame,
    store: Store,
    table: str,
    max_seconds: int = SECONDS_PER_DAY,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that joins each transfer to the delegations its receiver makes within
    ``max_seconds`` and appends the matches to ``table``.

    Either side may arrive arbitrarily late, so a stream-stream join would keep every transfer in
    state. Instead, both sides are stored in a history table in time buckets of ``max_seconds``, and
    each batch is joined only to the buckets it touches. Adaptive query execution can then handle
    skew from high-volume accounts.
    """
    history_table = f"{table}_sides"

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        batch = stage(
            batch_df, buckets=collect_set("bucket"), periods=collect_set("period")
        )
        folders = transaction.folders(history_table, batch.measures["periods"])
        buckets_sql = ", ".join(map(str, batch.measures["buckets"])) or "NULL"
        history = transaction.read_folders(history_table, folders).filter(
            f"bucket IN ({buckets_sql})"
        )
        join_pairs = (
            (batch.frame, batch.frame),
            (batch.frame, history),
            (history, batch.frame),
        )
        matches = union_by_name(
            *(_match_receipts_to_delegations(*pair, max_seconds) for pair in join_pairs)
        )
        sorted_batch = batch.frame.sortWithinPartitions("period", "bucket")
        run_concurrently(
            store.spark,
            lambda: transaction.append(table, matches),
            lambda: transaction.append(history_table, sorted_batch, ["period"]),
        )

    bucketed = _bucket_join_sides(events, max_seconds)
    with store.transaction() as setup:
        setup.create_if_absent(history_table, bucketed.schema)
        setup.create_if_absent(
            table,
            _match_receipts_to_delegations(bucketed, bucketed, max_seconds).schema,
        )
    return write_batches(
        bucketed, store, table, process_batch, "append", trigger_interval
    )


def _bucket_join_sides(events: DataFrame, max_seconds: int) -> DataFrame:
    """Assign receipts to their time ``bucket``, and delegations to theirs and the previous one."""
    timestamped = events.filter("block_timestamp IS NOT NULL")
    bucket = (
        f"(block_timestamp - pmod(block_timestamp, {max_seconds})) div {max_seconds}"
    )
    common_cols = ("id", "block_timestamp")
    receipts = (
        transfers(timestamped)
        .filter("value > 0")
        .selectExpr(
            *common_cols,
            "receiver AS delegator",
            "string(value) amount",
            f"{bucket} AS bucket",
        )
    )
    delegations = parse_delegation_changes(timestamped).selectExpr(
        *common_cols,
        "delegator",
        "delegate",
        f"explode(array({bucket} - 1, {bucket})) AS bucket",
    )
    return union_by_name(receipts, delegations).selectExpr(
        "*", f"bucket div {_BUCKETS_PER_FOLDER} period"
    )


def _match_receipts_to_delegations(
    receipt_side: DataFrame, delegation_side: DataFrame, max_seconds: int
) -> DataFrame:
    join_key = ["delegator", "bucket"]
    receipts = receipt_side.filter("amount IS NOT NULL").selectExpr(
        *join_key, "id AS transfer_id", "amount", "block_timestamp AS received_at"
    )
    delegations = delegation_side.filter("delegate IS NOT NULL").selectExpr(
        *join_key, "id AS delegation_id", "delegate", "block_timestamp AS delegated_at"
    )
    return (
        receipts.join(delegations, join_key)
        .withColumn("seconds_apart", expr("delegated_at - received_at"))
        .filter(col("seconds_apart").between(0, max_seconds))
        .select(
            "transfer_id",
            "delegation_id",
            "delegator",
            "delegate",
            "amount",
            "seconds_apart",
        )
    )
