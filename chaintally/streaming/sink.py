"""Exactly-once streaming writes to a store."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chaintally.filesystem import scratch_scope
from chaintally.session import SETTINGS
from chaintally.sources.store import Store, Transaction

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    **{
        name: value
        for name, value in SETTINGS.items()
        if name.startswith(_STATE_STORE_PREFIX)
    },
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count costs a lookup on every write.
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_partitions(spark: SparkSession, count: int | None) -> Iterator[None]:
    """Set the shuffle partition count for streams first started inside the block.

    The count is fixed for the life of a stream, and each partition writes checkpoint files in every
    batch. If ``count`` is None, the session's setting applies.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_count = spark.conf.get(conf_key)
    spark.conf.set(conf_key, count or original_count)
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_count)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the off-heap RocksDB state store for streams first started inside the block.

    State store settings already configured on the session take precedence.
    """
    unset_keys = [
        name for name in _ROCKSDB_SETTINGS if spark.conf.get(name, None) is None
    ]
    for name in unset_keys:
        spark.conf.set(name, _ROCKSDB_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def write_batches(
    stream: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    output_mode: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to the store in its own transaction.

    The batch id is committed with the data, so a batch that Spark replays after a restart is
    skipped. The checkpoint is kept in the store so that the two stay in sync. Without a
    ``trigger_interval``, such as ``"12 seconds"``, the query processes all available input and stops.
    """
    last_batch_key = f"last_batch_of_{stream_name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark), store.transaction() as transaction:
            if batch_id > transaction.marks.get(last_batch_key, -1):
                process_batch(transaction, batch_df)
                transaction.marks[last_batch_key] = batch_id
            else:
                # A replayed batch must still be executed so that the streaming state advances.
                batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{stream_name}")
        .trigger(**trigger)
        .foreachBatch(commit_batch)
        .start()
    )


def upsert_stream(
    stream: DataFrame,
    store: Store,
    table: str,
    key: Sequence[str],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the rows of a streaming aggregation that changed in each micro-batch."""

    def upsert_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.upsert(table, batch_df, key)

    _create_table(stream, store, table)
    return write_batches(stream, store, table, upsert_batch, "update", trigger_interval)


def append_stream(
    stream: DataFrame, store: Store, table: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each row of the stream to ``table`` exactly once."""

    def append_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        transaction.append(table, batch_df)

    _create_table(stream, store, table)
    return write_batches(stream, store, table, append_batch, "append", trigger_interval)


def _create_table(stream: DataFrame, store: Store, table: str) -> None:
    """Create an empty table if none exists, so it can be read before the first batch arrives."""
    with store.transaction() as transaction:
        transaction.create_if_absent(table, stream.schema)
