"""Test that incremental, repeated and resumed indexing runs produce the same result."""

import pytest

from chaintally.abi import DELEGATE_CHANGED, DELEGATE_VOTES_CHANGED, TRANSFER
from chaintally.functions.amounts import MAX_AMOUNT
from chaintally.ingest.block_times import (
    FAILED_BLOCKS,
    BackfillReport,
    backfill_block_times,
)
from chaintally.ingest.indexer import IndexReport, index_token, index_tokens
from chaintally.ingest.load import REJECTED_LOGS, LoadReport
from chaintally.ingest.runs import read_runs
from chaintally.ledger.views import UNIQUE_KEYS
from chaintally.plans.defaults import NEW_TOKEN, STORED_TOKEN
from chaintally.sources import schemas
from chaintally.sources.event_table import EVENTS, read_events, rewrite_events
from chaintally.sources.logs import ExportSource, Token
from chaintally.sources.store import Store
from tests.small_ledger import ENTRIES, A, B, X, Z, assert_views, expected_view
from tests.support import header, log_row, rows, table, word

LOGS = [log_row(*entry) for entry in ENTRIES]


def run(store: Store, logs: list[dict], blocks) -> IndexReport:
    source = ExportSource(
        table(store.spark, schemas.RAW_LOGS, logs),
        table(store.spark, schemas.BLOCK_HEADERS, map(header, blocks)),
    )
    return index_token(STORED_TOKEN.upper(), 100, source, store)


def test_incremental_and_repeated_runs_match_single_run(store):
    ignored_logs = [
        log_row(99, 0, TRANSFER, A, B, 1),
        log_row(101, 8, TRANSFER, A, B, 1, address=NEW_TOKEN),
    ]
    logs = [
        *LOGS,
        LOGS[0],
        *ignored_logs,
        log_row(104, 9, TRANSFER, A, B, 1, data="0x"),
    ]

    assert run(store, logs, [100, 102]) == IndexReport(
        102, LoadReport(14, 13), BackfillReport(2, 1)
    )
    assert rows(store.snapshot().read(FAILED_BLOCKS)) == [(101, "no_header")]
    for expected_load, filled_blocks in (
        (LoadReport(5, 4, rejected=1), 3),
        (LoadReport(1, 0, rejected=1), 0),
    ):
        assert run(store, logs, range(105)) == IndexReport(
            104, expected_load, BackfillReport(filled_blocks, 0)
        )

    snapshot = store.snapshot()
    assert_views(snapshot)
    assert rows(read_runs(snapshot).select("version", "counts.inserted")) == [
        (1, 13),
        (3, 4),
        (5, 0),
    ]
    assert rows(snapshot.read(REJECTED_LOGS).select("log_index", "reason")) == [
        (9, "bad_data")
    ]
    events = read_events(snapshot).orderBy("id").collect()
    assert [(row.block_number, row.log_index) for row in events] == [
        entry[:2] for entry in ENTRIES
    ]
    assert len({row.id for row in events}) == len(ENTRIES)
    assert len({row.created_at for row in events}) == 2
    with pytest.raises(ValueError, match="is an index of"):
        index_token(NEW_TOKEN, 0, ExportSource(None, read_events(snapshot)), store)


def test_loads_and_quarantines_logs_in_single_scan(spark, store, tmp_path, scans):
    mint = log_row(101, 0, TRANSFER, Z, A, 7)
    # Synthetic corrupt logs; the first two have the same key as the valid log.
    invalid_hex = mint | {
        "block_number": 100,
        "block_hash": word(100),
        "data": "0x" + "z" * 64,
    }
    null_data = mint | {"block_number": 102, "block_hash": word(102), "data": None}
    null_tx_hash = log_row(101, 1, TRANSFER, Z, A, 1, transaction_hash=None)
    records = [
        mint,
        mint,
        invalid_hex,
        invalid_hex,
        null_data,
        null_tx_hash,
        mint | {"topics": None},
    ]
    path = str(tmp_path / "export")
    table(spark, schemas.RAW_LOGS, records).write.parquet(path)
    headers_df = table(spark, schemas.BLOCK_HEADERS, map(header, range(105)))
    source = ExportSource(spark.read.parquet(path), headers_df)

    assert index_tokens([Token(STORED_TOKEN, 100)], source, store).load == LoadReport(
        6, 1, 4
    )
    snapshot = store.snapshot()
    assert rows(read_events(snapshot).select("block_number", "log_index")) == [(101, 0)]
    assert rows(
        snapshot.read(REJECTED_LOGS).select("block_number", "data", "reason", "copies")
    ) == [
        (100, invalid_hex["data"], "bad_data", 2),
        (101, null_tx_hash["data"], "bad_transaction", 1),
        (102, None, "bad_data", 1),
    ]
    assert sum(scan_path.endswith("/export") for scan_path in scans) == 1


def test_run_without_new_data_skips_event_reads_and_view_writes(store, event_reads):
    run(store, LOGS, [100, 104])
    before = store.snapshot()
    event_reads.clear()
    assert run(store, LOGS, [100, 104]).backfill == BackfillReport(0, 3)
    assert not event_reads
    assert all(
        store.snapshot().folders(t) == before.folders(t) for t in (EVENTS, *UNIQUE_KEYS)
    )


def test_late_header_backfill_reads_only_matching_partition(spark, store, event_reads):
    run(
        store,
        [*LOGS, log_row(5_000_000, 0, TRANSFER, A, B, 1)],
        [*range(105), 5_000_001],
    )
    event_reads.clear()
    headers_df = table(spark, schemas.BLOCK_HEADERS, [header(5_000_000)])
    assert (
        backfill_block_times(
            store, ExportSource(None, headers_df).block_times
        ).filled_blocks
        == 1
    )
    assert event_reads == {"block_range=5"}


def test_external_event_rewrite_invalidates_indexer_state(store):
    run(store, LOGS, range(105))
    with store.transaction() as transaction:
        rewrite_events(
            transaction, lambda df: df, lambda df: df.filter("block_number < 103")
        )
    assert run(store, LOGS, range(105)).load.inserted == 4
    assert_views(store.snapshot())


@pytest.mark.parametrize(
    ("stop_after", "events_kept"), [(EVENTS, False), ("top_1000_holders", True)]
)
def test_interrupted_run_recovers_on_restart(store, stop_after, events_kept):
    class FailingStore(Store):
        def write_files(self, table_name, df, partition_by):
            files = super().write_files(table_name, df, partition_by)
            if table_name == stop_after:
                raise InterruptedError
            return files

    with pytest.raises(InterruptedError):
        run(FailingStore(store.spark, store.root), LOGS, range(105))
    assert (EVENTS in store.snapshot()) == events_kept
    assert "delegate_power" not in store.snapshot()
    assert run(store, LOGS, range(105)).load.inserted == (
        0 if events_kept else len(LOGS)
    )
    assert_views(store.snapshot())


def test_views_preserve_max_amount(store):
    entries = [
        (100, 0, TRANSFER, Z, A, MAX_AMOUNT),
        (5000, 0, TRANSFER, Z, A, MAX_AMOUNT),
        (5000, 1, TRANSFER, A, B, 9),
        (5000, 2, DELEGATE_CHANGED, A, Z, X),
        (5000, 3, DELEGATE_VOTES_CHANGED, X, 0, MAX_AMOUNT),
    ]
    run(store, [log_row(*entry) for entry in entries], [5000])
    balance = str(2 * MAX_AMOUNT - 9)
    snapshot = store.snapshot()
    assert rows(snapshot.read("top_1000_holders")) == [
        (A, balance, 5000, 1),
        (B, "9", 5000, 2),
    ]
    assert rows(snapshot.read("current_delegations")) == [(A, balance, X, Z, 60_000)]
    assert snapshot.read("current_delegate_power").first().voting_power == str(
        MAX_AMOUNT
    )
    assert (
        sum(int(row[2]) for row in snapshot.read("current_token_balances").collect())
        == 0
    )


def test_tokens_resume_independently_in_shared_table(spark, store):
    new_token_logs = [
        log | {"address": NEW_TOKEN, "block_hash": word("twin", log)} for log in LOGS
    ]
    logs_df = table(spark, schemas.RAW_LOGS, LOGS + new_token_logs)
    source = ExportSource(
        logs_df, table(spark, schemas.BLOCK_HEADERS, map(header, range(105)))
    )
    first = Token(STORED_TOKEN, 100)
    second = Token(NEW_TOKEN, 100)
    reports = [
        index_tokens(tokens, source, store) for tokens in ([first], [first, second])
    ]
    assert [report.load for report in reports] == [LoadReport(len(LOGS), len(LOGS))] * 2
    for name in UNIQUE_KEYS:
        actual = rows(store.snapshot().read(name).drop("last_refreshed"))
        assert set(actual) == {
            (t.contract, *row) for t in (first, second) for row in expected_view(name)
        }
