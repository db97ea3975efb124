"""Streaming jobs match the batch result after late data, a restart and a replayed micro-batch."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chaintally.abi import DELEGATE_CHANGED, DELEGATE_VOTES_CHANGED, TRANSFER
from chaintally.functions.amounts import MAX_AMOUNT, WIDE
from chaintally.ingest.block_times import FAILED_BLOCKS
from chaintally.ingest.load import REJECTED_LOGS
from chaintally.plans import defaults, indexing, statements, streams
from chaintally.sources import schemas
from chaintally.sources.event_table import read_events
from chaintally.sources.logs import Token, header_times
from chaintally.sources.store import Store
from chaintally.sources.tables import read_table, table_path
from chaintally.streaming import alerts, ingest, state
from chaintally.streaming.index import LIVE_POWER, live_accounts, update_index
from chaintally.streaming.ingest import ingest_logs
from chaintally.streaming.sink import upsert_stream
from chaintally.streaming.sources import read_file_stream, replay_table
from tests.small_ledger import A, B, X, Y, Z
from tests.support import (
    assert_rows_equal,
    run_duckdb,
    fetch_duckdb_rows,
    create_events_df,
    header,
    log_row,
    rows,
    table,
)

TOKEN = Token(defaults.STORED_TOKEN, 0)
JOBS = {
    "stream_current_balances": (state.current_balances, "address"),
    "stream_current_delegate_power": (state.current_delegate_power, "delegate_address"),
    "stream_current_delegations": (state.current_delegations, "delegator"),
    "stream_hourly_volume": (state.hourly_volume, "hour_start"),
    "stream_power_alerts": (alerts.power_alerts, None),
}


class FailAfterSecondBatch(Store):
    """Fails after committing the second batch but before Spark checkpoints it, forcing a replay."""

    def commit(self, version, manifest):
        super().commit(version, manifest)
        if any(
            key.startswith("last_batch") and value == 1
            for key, value in self.snapshot().marks.items()
        ):
            raise InterruptedError


def run_with_restart(start_query, store, data_dir, table_name, input_dir) -> None:
    """Stream two parts of a table out of order, fail the query, add the third part and restart."""
    input_dir.mkdir()
    source_table = pq.read_table(table_path(data_dir, table_name))
    stream_df = read_file_stream(
        store.spark, str(input_dir), schemas.BY_TABLE[table_name], files_per_batch=1
    )

    def write_part(part: int) -> None:
        pq.write_table(source_table[part::3], input_dir / f"{part}.parquet")
        # Backdate each file's modification time to a month before the previous file's.
        os.utime(input_dir / f"{part}.parquet", (0, 1_700_000_000 - part * 2_600_000))

    write_part(0)
    write_part(1)
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        start_query(
            stream_df, FailAfterSecondBatch(store.spark, store.root)
        ).awaitTermination()
    write_part(2)
    start_query(stream_df, store).awaitTermination()


def test_delegation_alerts_recover_after_restart_without_state_operators(
    store, untidy_dir, tmp_path
):
    queries = []

    def start_query(events_df, target_store):
        queries.append(alerts.start_delegation_alerts(events_df, target_store, "live"))
        return queries[-1]

    run_with_restart(start_query, store, untidy_dir, "chain_events", tmp_path / "inbox")
    expected = run_duckdb(
        untidy_dir, statements.statement("stream_receive_then_delegate")
    )
    assert_rows_equal(store.snapshot().read("live"), expected)
    assert not queries[-1].lastProgress.stateOperators


def test_index_update_recovers_after_restart(spark, store, untidy_dir, tmp_path):
    headers_path = table_path(untidy_dir, "block_headers")
    spool_dir = str(tmp_path / "headers")

    def start_query(logs, target_store):
        headers = replay_table(spark, headers_path, schemas.BLOCK_HEADERS, spool_dir)
        return update_index(
            logs, headers, defaults.tokens(spark, untidy_dir), target_store
        )

    run_with_restart(start_query, store, untidy_dir, "raw_logs", tmp_path / "inbox")
    expected = run_duckdb(untidy_dir, statements.statement("stream_index_update"))
    assert_rows_equal(live_accounts(store.snapshot()), expected)


def append_and_read_stream(spark, folder, schema: str, records):
    """Append records to a Parquet directory and return a streaming DataFrame over it."""
    table(spark, schema, records).write.mode("append").parquet(str(folder))
    return read_file_stream(spark, str(folder), schema)


def test_deduplication_reads_only_partitions_with_superseded_events(
    spark, store, tmp_path, event_reads
):
    def ingest_batch(*logs) -> tuple[set[str], list[int]]:
        event_reads.clear()
        stream_df = append_and_read_stream(
            spark, tmp_path / "logs", schemas.RAW_LOGS, logs
        )
        get_block_times = partial(
            header_times, headers=table(spark, schemas.BLOCK_HEADERS, [])
        )
        ingest_logs(stream_df, [TOKEN], get_block_times, store).awaitTermination()
        partitions_read = set(event_reads)
        return partitions_read, sorted(
            row.block_number for row in read_events(store.snapshot()).collect()
        )

    first_log, second_log, third_log = (
        log_row(n * 1_000_000, 0, TRANSFER, Z, A, 1) for n in (9, 5, 7)
    )
    assert ingest_batch(first_log, second_log) == (set(), [5_000_000, 9_000_000])
    later_duplicate, earlier_duplicate = (
        first_log | {"block_number": n} for n in (12_000_000, 3)
    )
    assert ingest_batch(first_log, later_duplicate, third_log, third_log) == (
        set(),
        [5_000_000, 7_000_000, 9_000_000],
    )
    assert ingest_batch(earlier_duplicate) == (
        {"block_range=9"},
        [3, 5_000_000, 7_000_000],
    )


def ingest_more(spark, store, folder, logs):
    """Ingest additional logs without block timestamps and return the terminated query."""
    get_block_times = partial(
        header_times, headers=table(spark, schemas.BLOCK_HEADERS, [])
    )
    query = ingest_logs(
        append_and_read_stream(spark, folder, schemas.RAW_LOGS, logs),
        [TOKEN],
        get_block_times,
        store,
    )
    query.awaitTermination()
    return query


def test_superseding_an_event_does_not_restage_the_batch(
    spark, store, tmp_path, monkeypatch
):
    first_log, *other_logs = (
        log_row(9, index, TRANSFER, Z, A, 1) for index in range(20)
    )
    ingest_more(spark, store, tmp_path / "logs", [first_log])
    staged_outputs, original_stage = [], ingest.stage

    def stage_spy(df, **metrics):
        staged_outputs.append(original_stage(df, **metrics))
        return staged_outputs[-1]

    monkeypatch.setattr(ingest, "stage", stage_spy)
    ingest_more(
        spark, store, tmp_path / "logs", [first_log | {"block_number": 3}, *other_logs]
    )
    assert rows(read_events(store.snapshot()).groupBy("block_number").count()) == [
        (3, 1),
        (9, 19),
    ]
    assert [output.rows for output in staged_outputs].count(20) == 1


def test_superseded_event_is_looked_up_once(spark, store, tmp_path, scans, monkeypatch):
    superseded_log, retained_log = (
        log_row(9, index, TRANSFER, Z, A, 1) for index in range(2)
    )
    ingest_more(spark, store, tmp_path / "logs", [superseded_log, retained_log])
    lookup_files = []
    original_rewrite = ingest.rewrite_events

    def rewrite_spy(transaction, affected, **kwargs):
        lookup_files.extend(affected(read_events(transaction)).inputFiles())
        original_rewrite(transaction, affected, **kwargs)

    monkeypatch.setattr(ingest, "rewrite_events", rewrite_spy)
    # Synthetic data: duplicates, and logs with a null payload, hash or block number.
    earlier_duplicate = superseded_log | {"block_number": 3, "block_hash": None}
    null_data_log = log_row(4, 0, TRANSFER, Z, A, 1, data=None)
    invalid_logs = [
        null_data_log,
        null_data_log,
        retained_log | {"transaction_hash": None},
        retained_log | {"block_number": None},
    ]
    ingest_more(
        spark,
        store,
        tmp_path / "logs",
        [earlier_duplicate, earlier_duplicate, retained_log, *invalid_logs],
    )

    snapshot = store.snapshot()
    assert rows(read_events(snapshot).select("block_number", "log_index")) == [
        (3, 0),
        (9, 1),
    ]
    rejected_df = snapshot.read(REJECTED_LOGS).select("reason", "copies")
    assert rows(rejected_df) == [("bad_data", 2), ("bad_transaction", 1)]
    assert not any("/events/" in path for path in lookup_files)
    # One scan finds the stored event with the same key, and one rewrites its partition.
    assert sum("/events/" in path for path in scans) == 2


def test_deduplication_state_uses_rocksdb_when_provider_is_unset(
    spark, store, tmp_path
):
    config_key = "spark.sql.streaming.stateStore.providerClass"
    original_provider = spark.conf.get(config_key)
    spark.conf.unset(config_key)
    try:
        query = ingest_more(
            spark, store, tmp_path / "logs", [log_row(9, 0, TRANSFER, Z, A, 1)]
        )
        assert spark.conf.get(config_key, None) is None
    finally:
        spark.conf.set(config_key, original_provider)
    [state_operator] = query.lastProgress.stateOperators
    assert any(name.startswith("rocksdb") for name in state_operator.customMetrics)


def test_index_update_reconciles_superseded_events_and_late_headers(
    spark, store, tmp_path
):
    def apply_batch(logs, blocks) -> list[tuple]:
        logs = append_and_read_stream(spark, tmp_path / "logs", schemas.RAW_LOGS, logs)
        headers = append_and_read_stream(
            spark, tmp_path / "headers", schemas.BLOCK_HEADERS, map(header, blocks)
        )
        update_index(logs, headers, [TOKEN], store).awaitTermination()
        return rows(live_accounts(store.snapshot()).drop("contract"))

    retained_logs = [
        log_row(5, 0, TRANSFER, Z, A, 7),
        log_row(5, 1, DELEGATE_CHANGED, A, Z, X),
    ]
    forked_logs = [
        log_row(9, 0, TRANSFER, A, B, 2),
        log_row(9, 1, DELEGATE_CHANGED, A, X, Y),
    ]
    assert apply_batch(retained_logs + forked_logs, [9])[1:] == [
        (A, "5", 9, Y, 108, "5", None, None),
        (B, "2", 9, None, None, None, None, None),
    ]
    same_keys = {"transaction_hash": forked_logs[0]["transaction_hash"]}
    earlier_duplicates = [
        log_row(4, 0, TRANSFER, Z, A, 1, **same_keys),
        log_row(4, 1, DELEGATE_CHANGED, A, Z, Y, **same_keys),
    ]
    assert apply_batch(earlier_duplicates, [4])[1:] == [
        (A, "8", 5, X, None, "8", None, None)
    ]
    assert rows(store.snapshot().read(FAILED_BLOCKS)) == [(5, "no_header")]
    assert apply_batch([], [5])[1:] == [(A, "8", 5, X, 60, "8", None, None)]
    assert rows(store.snapshot().read(FAILED_BLOCKS)) == []


def update_more(spark, store, folder, logs, headers) -> list[tuple]:
    """Apply additional logs and headers, and return all accounts except the zero address."""
    logs = append_and_read_stream(spark, folder / "logs", schemas.RAW_LOGS, logs)
    headers = append_and_read_stream(
        spark, folder / "headers", schemas.BLOCK_HEADERS, headers
    )
    update_index(logs, headers, [TOKEN], store).awaitTermination()
    return rows(
        live_accounts(store.snapshot()).drop("contract").filter(f"address != '{Z}'")
    )


def test_late_header_does_not_recompute_aggregates(spark, store, tmp_path, scans):
    mint = log_row(5, 0, TRANSFER, Z, A, 7)
    vote = log_row(5, 1, DELEGATE_VOTES_CHANGED, X, 0, 7)
    # Synthetic data: a duplicate log, plus a log and a header with null block numbers.
    logs = [mint, vote, vote, mint | {"block_number": None}]
    update_more(spark, store, tmp_path, logs, [header(5) | {"block_number": None}])
    snapshot = store.snapshot()
    assert snapshot.read_folders(LIVE_POWER, snapshot.folders(LIVE_POWER)).count() == 1
    scans.clear()
    assert update_more(spark, store, tmp_path, [], [header(5), header(5)]) == [
        (A, "7", 5, None, None, None, None, None),
        (X, None, None, None, None, None, "7", 60),
    ]
    # One scan backfills the event timestamps, and one selects the vote events.
    assert sum("/events/" in path for path in scans) == 2


def test_corrected_timestamp_overwrites_later_timestamp(spark, store, tmp_path):
    apply_batch = partial(update_more, spark, store, tmp_path)
    apply_batch([log_row(5, 0, DELEGATE_CHANGED, A, Z, X)], [header(5)])
    # Synthetic data: the header is redelivered with a null timestamp, then with an earlier one.
    apply_batch(
        [log_row(5, 1, TRANSFER, Z, A, 7)], [header(5) | {"block_timestamp": None}]
    )
    assert apply_batch([], [header(5) | {"block_timestamp": 1}]) == [
        (A, "7", 5, X, 1, "7", None, None)
    ]


def test_stream_resumes_from_batch_built_index(spark, store, untidy_dir):
    indexing.index_all_tokens(spark, untidy_dir, store.root)
    expected = run_duckdb(untidy_dir, statements.statement("stream_index_update"))
    assert_rows_equal(
        streams.stream_index_update(spark, untidy_dir, store.root, partitions=2),
        expected,
    )


def test_ingestion_recovers_after_restart(spark, store, untidy_dir, tmp_path):
    tokens = defaults.tokens(spark, untidy_dir)
    get_block_times = partial(
        header_times, headers=read_table(spark, untidy_dir, "block_headers")
    )

    def start_query(logs, target_store):
        return ingest_logs(logs, tokens, get_block_times, target_store)

    run_with_restart(start_query, store, untidy_dir, "raw_logs", tmp_path / "inbox")
    expected = run_duckdb(untidy_dir, statements.statement("stream_ingest_logs"))
    events_df = read_events(store.snapshot()).withColumnRenamed("address", "contract")
    assert_rows_equal(events_df.select(*expected.column_names), expected)
    assert events_df.select("id").distinct().count() == expected.num_rows
    rejected_df = store.snapshot().read(REJECTED_LOGS)
    assert rows(rejected_df.select("block_hash", "log_index")) == fetch_duckdb_rows(
        untidy_dir,
        """SELECT block_hash, log_index FROM checked_logs JOIN token_contracts USING (contract)
           WHERE is_core AND block_number >= start_block AND reason IS NOT NULL""",
    )


def test_rerunning_a_streaming_plan_is_idempotent(spark, store, untidy_dir):
    initial_rows = rows(streams.stream_current_balances(spark, untidy_dir, store.root))
    initial_snapshot = store.snapshot()
    assert initial_snapshot.marks["last_batch_of_live_current_balances"] >= 2
    assert (
        rows(streams.stream_current_balances(spark, untidy_dir, store.root))
        == initial_rows
    )
    assert store.snapshot().version == initial_snapshot.version


def test_wide_precision_balances_accumulate_across_batches(spark, store, tmp_path):
    input_dir = str(tmp_path / "inbox")
    mints = [(block, 0, TRANSFER, Z, A, MAX_AMOUNT) for block in (1, 3)]
    for entry in (mints[0], (2, 0, DELEGATE_CHANGED, A, Z, X), mints[1]):
        create_events_df(spark, [entry]).write.mode("append").parquet(input_dir)
    events_df = read_file_stream(spark, input_dir, schemas.EVENTS, files_per_batch=1)
    delegations_df = state.current_delegations(events_df, WIDE)
    upsert_stream(delegations_df, store, "live", ["delegator"]).awaitTermination()
    assert rows(store.snapshot().read("live")) == [(A, str(2 * MAX_AMOUNT), X, Z, 24)]
