"""Streaming jobs run over a replay of a table's history. Each returns the table it maintains.

``partitions`` is the number of state store partitions, by default the session's shuffle
partitions. It is fixed when a stream first starts on a ``target``, so size it for future growth.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chaintally.plans import defaults
from chaintally.sources import schemas
from chaintally.sources.event_table import read_events
from chaintally.sources.logs import header_times
from chaintally.sources.store import Store
from chaintally.sources.tables import read_table, table_path
from chaintally.streaming import alerts, state
from chaintally.streaming.index import live_accounts, update_index
from chaintally.streaming.ingest import ingest_logs
from chaintally.streaming.sink import append_stream, state_partitions, upsert_stream
from chaintally.streaming.sources import replay_table


def stream_ingest_logs(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Ingest the listed tokens' logs as they arrive, deduplicated and with block timestamps."""
    store = defaults.open_store(spark, target)
    add_timestamps = partial(
        header_times, headers=read_table(spark, data_dir, "block_headers")
    )
    logs = _replay_input_table(store, data_dir, "raw_logs")
    with state_partitions(spark, partitions):
        query = ingest_logs(
            logs, defaults.tokens(spark, data_dir), add_timestamps, store
        )
    query.awaitTermination()
    return read_events(store.snapshot()).selectExpr(
        "address AS contract",
        "event_type",
        "transaction_hash",
        "log_index",
        "block_number",
        "block_hash",
        "block_timestamp",
        "args",
    )


def stream_index_update(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Keep all listed tokens' events, block times, balances, power and delegations up to date."""
    store = defaults.open_store(spark, target)
    logs, headers = (
        _replay_input_table(store, data_dir, table)
        for table in ("raw_logs", "block_headers")
    )
    with state_partitions(spark, partitions):
        query = update_index(logs, headers, defaults.tokens(spark, data_dir), store)
    query.awaitTermination()
    return live_accounts(store.snapshot())


def stream_current_balances(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Keep every account's balance up to date as transfers arrive."""
    return _run_stream_job(
        spark, data_dir, target, partitions, state.current_balances, "address"
    )


def stream_current_delegate_power(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Keep every delegate's voting power up to date, even when events arrive out of order."""
    job = state.current_delegate_power
    return _run_stream_job(spark, data_dir, target, partitions, job, "delegate_address")


def stream_current_delegations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Keep each delegator's delegation and balance up to date."""
    return _run_stream_job(
        spark, data_dir, target, partitions, state.current_delegations, "delegator"
    )


def stream_hourly_volume(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Keep hourly transfer counts and volume up to date, including late-arriving events."""
    return _run_stream_job(
        spark, data_dir, target, partitions, state.hourly_volume, "hour_start"
    )


def stream_power_alerts(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Emit one alert for each large, sudden change in a delegate's voting power."""
    return _run_stream_job(spark, data_dir, target, partitions, alerts.power_alerts)


def stream_receive_then_delegate(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Join incoming transfers to delegations made within a day to flag possible vote buying."""
    store = defaults.open_store(spark, target)
    table = "live_receive_then_delegate"
    events = _replay_input_table(store, data_dir, "chain_events")
    alerts.start_delegation_alerts(events, store, table).awaitTermination()
    return store.snapshot().read(table)


def _replay_input_table(store: Store, data_dir: str, table: str) -> DataFrame:
    replay_dir = f"{store.root}/_replays/{table}"
    return replay_table(
        store.spark, table_path(data_dir, table), schemas.BY_TABLE[table], replay_dir
    )


def _run_stream_job(
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    partitions: int | None,
    job: Callable[[DataFrame], DataFrame],
    key: str | None = None,
) -> DataFrame:
    """Run ``job`` over the stored events. Upsert its output by ``key`` if given, else append."""
    store = defaults.open_store(spark, target)
    table = f"live_{job.__name__}"
    output_df = job(_replay_input_table(store, data_dir, "chain_events"))
    with state_partitions(spark, partitions):
        if key:
            query = upsert_stream(output_df, store, table, [key])
        else:
            query = append_stream(output_df, store, table)
    query.awaitTermination()
    return store.snapshot().read(table)
