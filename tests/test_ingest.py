"""Tests for log decoding, event loading and event table repair."""

import json
from functools import partial

import pytest

from chaintally import abi
from chaintally.abi import TRANSFER, ArgumentType
from chaintally.functions.amounts import DECIMAL, MAX_AMOUNT
from chaintally.ingest import block_times, load, maintenance
from chaintally.ingest.decode import RAW_COLUMNS, decode_logs
from chaintally.ingest.validate import InvalidEventsError
from chaintally.plans import indexing
from chaintally.plans.defaults import STORED_TOKEN, open_event_store
from chaintally.sources import schemas
from chaintally.sources.event_table import EVENTS, read_events
from chaintally.sources.logs import header_times
from chaintally.sources.store import Store
from chaintally.sources.tables import read_table
from tests.small_ledger import A, B
from tests.support import (
    fetch_duckdb_rows,
    log_row,
    to_rpc_log,
    sort_records,
    rows,
    table,
    word,
)


@pytest.fixture
def untidy_store(spark, untidy_dir, store) -> Store:
    return open_event_store(spark, untidy_dir, store.root)


def test_builtin_and_custom_events_round_trip(spark):
    inputs = [
        {"name": "voter", "type": "address"},
        {"name": "proposal", "type": "uint64", "indexed": True},
        {"name": "digest", "type": "bytes32", "indexed": True},
        {"name": "weight", "type": "uint256"},
    ]
    contract_abi = [
        {"type": "constructor"},
        {"type": "event", "name": "Voted", "inputs": inputs},
    ]
    events = abi.TOKEN_EVENTS + abi.parse_abi_events(
        contract_abi, {"Voted": word("Voted")}
    )
    factories = {
        ArgumentType.ADDRESS: lambda position: word(position)[:42],
        ArgumentType.AMOUNT: lambda position: MAX_AMOUNT >> 70 * position,
        ArgumentType.WORD: word,
    }
    payloads = [
        {a.name: factories[a.kind](n) for n, a in enumerate(e.arguments)}
        for e in events
    ]
    logs = [
        log_row(1, n, event, *payloads[n].values()) for n, event in enumerate(events)
    ]
    decoded_df = decode_logs(table(spark, schemas.RAW_LOGS, logs), events).orderBy(
        "log_index"
    )
    assert [(row.event_type, row.args) for row in decoded_df.collect()] == [
        (event.name, json.dumps(payload, separators=(",", ":")))
        for event, payload in zip(events, payloads)
    ]


def test_loading_decoded_logs_is_idempotent(spark, untidy_dir, untidy_store):
    existing_rows = set(rows(read_events(untidy_store.snapshot())))
    appended_df = indexing.load_decoded_events(spark, untidy_dir, untidy_store.root)
    assert rows(appended_df.drop("id")) == fetch_duckdb_rows(
        untidy_dir,
        """SELECT event_type, transaction_hash, log_index, args, transaction_index, address,
                  block_hash, block_number, NULL
           FROM checked_arrivals
           ANTI JOIN stored_keys USING (event_type, transaction_hash, log_index)
           WHERE reason IS NULL QUALIFY arrival_id = min(arrival_id) OVER (
               PARTITION BY event_type, transaction_hash, log_index)""",
    )
    ids = [row.id for row in appended_df.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > max(row[0] for row in existing_rows)

    rerun_report = load.load_decoded(
        read_table(spark, untidy_dir, "decoded_logs"), untidy_store
    )
    snapshot = untidy_store.snapshot()
    counts_sql = "SELECT count(*), count(reason) FROM checked_arrivals"
    [(input_count, invalid_count)] = fetch_duckdb_rows(untidy_dir, counts_sql)
    assert (
        rerun_report == load.LoadReport(input_count, 0, invalid_count)
        and invalid_count > 0
    )
    assert rerun_report.offered > 0 and rerun_report.inserted == 0
    assert existing_rows < set(rows(read_events(snapshot)))
    assert rows(
        snapshot.read(load.REJECTED_EVENTS).select("arrival_id", "reason")
    ) == fetch_duckdb_rows(
        untidy_dir,
        "SELECT arrival_id, reason FROM checked_arrivals WHERE reason IS NOT NULL",
    )


def test_strict_load_fails_before_writing(spark, untidy_dir, store):
    with pytest.raises(InvalidEventsError):
        load.load_decoded(
            read_table(spark, untidy_dir, "decoded_logs"), store, strict=True
        )
    assert store.snapshot().version == 0


def test_only_committed_batches_insert_rows(spark, untidy_dir, untidy_store):
    initial_count = read_events(untidy_store.snapshot()).count()
    decoded_df = read_table(spark, untidy_dir, "decoded_logs")
    report = load.load_batches(decoded_df, untidy_store).collect()
    inserted_count = read_events(untidy_store.snapshot()).count() - initial_count
    assert {row.inserted for row in report if not row.committed} == {0}
    assert inserted_count == sum(row.inserted for row in report) > 0


def test_json_import_round_trips_logs_and_quarantines_corrupt_lines(store, tmp_path):
    logs = [
        log_row(7, 0, TRANSFER, A, B, 1),
        log_row(8, 1, TRANSFER, A, B, 2, topics=[None]),
    ]
    valid_lines = [json.dumps(to_rpc_log(log)) for log in logs]
    # Synthetic corrupt lines, mapped to their expected rejection reasons.
    corrupt_lines = {
        valid_lines[0][:-1]: "bad_json",
        valid_lines[0] + valid_lines[1]: "bad_json",
        f"{valid_lines[0]},{valid_lines[1]}": "bad_json",
        "[]": "bad_json",
        '{"logIndex": "7"}': "no_position",
        json.dumps(to_rpc_log(logs[0]) | {"transactionIndex": "0xzz"}): "bad_quantity",
    }
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "logs.json").write_text(
        "\n".join([*valid_lines, "", valid_lines[0], *corrupt_lines])
    )

    imported_df = load.import_log_files(str(tmp_path / "export"), store)
    expected = [
        (*(log[name] for name in RAW_COLUMNS), n) for log, n in zip(logs, (2, 1))
    ]
    assert rows(imported_df) == sort_records(expected)
    quarantined_df = store.snapshot().read(load.CORRUPT_LINES)
    assert dict(quarantined_df.select("line", "reason").collect()) == corrupt_lines


def test_import_shuffles_logs_only_once(store, tmp_path, monkeypatch, capsys):
    logs = [log_row(block, 0, TRANSFER, A, B, 1) for block in (9, 7, 8, 7)]
    (tmp_path / "export").mkdir()
    for file_idx, log in enumerate(logs):
        (tmp_path / "export" / f"{file_idx}.json").write_text(
            json.dumps(to_rpc_log(log))
        )
    original_stage = load.stage
    original_write_files = store.write_files

    def explain_and_stage(df):
        df.explain()
        return original_stage(df)

    def explain_and_write(table_name, df, partition_by):
        if table_name == load.IMPORTED_LOGS:
            df.explain()
        return original_write_files(table_name, df, partition_by)

    monkeypatch.setattr(load, "stage", explain_and_stage)
    monkeypatch.setattr(store, "write_files", explain_and_write)
    imported_df = load.import_log_files(str(tmp_path / "export"), store)
    assert rows(imported_df.select("block_number", "copies")) == [
        (7, 2),
        (8, 1),
        (9, 1),
    ]
    assert capsys.readouterr().out.count("Exchange") == 1


def test_backfill_updates_only_timestamps_and_is_idempotent(
    spark, untidy_dir, untidy_store
):
    get_timestamps = partial(
        header_times, headers=read_table(spark, untidy_dir, "block_headers")
    )
    initial = untidy_store.snapshot()
    first_report = block_times.backfill_block_times(untidy_store, get_timestamps)
    backfilled = untidy_store.snapshot()
    rerun_report = block_times.backfill_block_times(untidy_store, get_timestamps)
    assert first_report.filled_blocks > 0 == rerun_report.filled_blocks
    assert first_report.failed_blocks == rerun_report.failed_blocks > 0
    assert untidy_store.snapshot().folders(EVENTS) == backfilled.folders(EVENTS)
    before, after = (
        rows(read_events(s).drop("block_timestamp")) for s in (initial, backfilled)
    )
    assert before == after


def test_migration_is_idempotent(spark, untidy_dir, tmp_path):
    first_store, rerun_store = (
        Store(spark, str(tmp_path / name)) for name in ("once", "twice")
    )
    first_report = maintenance.migrate_events(
        read_table(spark, untidy_dir, "chain_events"), first_store
    )
    rerun_report = maintenance.migrate_events(
        read_events(first_store.snapshot()), rerun_store
    )
    assert first_report.removed == first_report.read - first_report.kept > 0
    assert rerun_report == maintenance.MigrationReport(
        first_report.kept, first_report.kept, 0
    )
    assert rows(read_events(first_store.snapshot())) == rows(
        read_events(rerun_store.snapshot())
    )


def test_reorg_repair_deletes_only_orphaned_events(spark, untidy_dir, untidy_store):
    headers_df = read_table(spark, untidy_dir, "block_headers")
    assert (
        maintenance.repair_reorganized_blocks(untidy_store, headers_df, DECIMAL).rows
        > 0
    )
    repaired_df = read_events(untidy_store.snapshot())
    assert maintenance.find_orphaned_blocks(repaired_df, headers_df).rows == 0
    assert rows(repaired_df.select("id")) == fetch_duckdb_rows(
        untidy_dir,
        """SELECT id FROM checked_events LEFT JOIN block_headers h USING (block_number)
           WHERE block_key = coalesce(h.block_hash, block_key)""",
    )


def test_missed_log_recovery_is_idempotent(spark, untidy_dir, untidy_store):
    raw_logs_df = read_table(spark, untidy_dir, "raw_logs")
    existing_rows = set(rows(read_events(untidy_store.snapshot())))
    recovered_count = maintenance.recover_missed_logs(
        untidy_store, raw_logs_df, [STORED_TOKEN]
    ).count()
    assert (
        len(set(rows(read_events(untidy_store.snapshot()))) ^ existing_rows)
        == recovered_count
        > 0
    )
    assert (
        maintenance.recover_missed_logs(
            untidy_store, raw_logs_df, [STORED_TOKEN]
        ).count()
        == 0
    )
