"""Tests for the store's atomic transactions, partition pruning and selective rewrites."""

import pytest

from chaintally.abi import TRANSFER
from chaintally.ingest.maintenance import compact_events
from chaintally.operators.small import literal_table
from chaintally.sources import store as store_module
from chaintally.sources.event_table import (
    EVENTS,
    copy_events,
    read_events,
    rewrite_events,
    write_events,
)
from chaintally.sources.store import Store
from tests.small_ledger import A, B
from tests.support import create_events_df, get_executed_plan, rows

BLOCKS = (10, 999_999, 1_000_000, 2_500_000)


@pytest.fixture
def spread_store(spark, store) -> Store:
    return copy_events(
        create_events_df(spark, [(b, 0, TRANSFER, A, B, 1) for b in BLOCKS]), store
    )


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with store.transaction() as transaction:
        transaction.replace("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), store.transaction() as transaction:
        transaction.append("numbers", spark.range(5, 9))
        transaction.replace("others", spark.range(1))
        raise ZeroDivisionError
    assert rows(store.snapshot().read("numbers")) == [(0,), (1,)]
    assert "others" not in store.snapshot()


def test_snapshot_is_isolated_from_later_commits(spark, tmp_path):
    store = Store(spark, str(tmp_path / "name with spaces"))
    snapshots = []
    for size in range(1, 7):
        with store.transaction() as transaction:
            transaction.replace("numbers", spark.range(size))
        snapshots.append(store.snapshot())
    for size, snapshot in enumerate(snapshots, start=1):
        assert snapshot.version == snapshot.read("numbers").count() == size


def test_concurrent_write_conflict_fails_second_commit(spark, store):
    with pytest.raises(FileExistsError), store.transaction() as stale_transaction:
        stale_transaction.replace("numbers", spark.range(1))
        with store.transaction() as concurrent_transaction:
            concurrent_transaction.replace("numbers", spark.range(3))
    assert store.snapshot().read("numbers").count() == 3


def test_upserts_keep_latest_row_across_layer_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_LAYERS", 3)
    expected = {}
    for batch in (
        {1: "a", 2: "z"},
        {2: "b"},
        {3: "c"},
        {1: None},
        {},
        {3: "a", 4: "d"},
    ):
        with store.transaction() as transaction:
            transaction.upsert(
                "t", literal_table(spark, batch.items(), "k int, v string"), ["k"]
            )
        expected |= batch
        assert rows(store.snapshot().read("t")) == sorted(expected.items())


def test_upsert_deletes_rows_that_fail_predicate(spark, store):
    for batch in ({1: "a", 2: "b"}, {1: None, 3: None}):
        with store.transaction() as transaction:
            batch_df = literal_table(spark, batch.items(), "k int, v string")
            transaction.upsert("t", batch_df, ["k"], where="v IS NOT NULL")
    assert rows(store.snapshot().read("t")) == [(2, "b")]


def test_manifest_does_not_grow_with_file_count_or_empty_writes(spark, store):
    with store.transaction() as transaction:
        transaction.append("numbers", spark.range(0, 20, numPartitions=20))
        transaction.append("numbers", spark.range(0))
    assert len(store.snapshot().folders("numbers")) == 1
    assert len(store.snapshot().read("numbers").inputFiles()) == 20


def test_range_reads_prune_partitions(spread_store):
    events_df = read_events(
        spread_store.snapshot(), "Transfer", from_block=999_999, to_block=1_000_000
    )
    assert sorted(row.block_number for row in events_df.collect()) == [
        999_999,
        1_000_000,
    ]
    assert (
        "block_range"
        in get_executed_plan(events_df).split("PartitionFilters")[1].split("]")[0]
    )


def test_rewrite_replaces_only_affected_folders(spread_store):
    original_folders = set(spread_store.snapshot().folders(EVENTS))
    with spread_store.transaction() as transaction:
        rewrite_events(
            transaction,
            affected=lambda events_df: events_df.filter("block_number = 2500000"),
            change=lambda events_df: events_df.filter("block_number != 2500000"),
        )
    snapshot = spread_store.snapshot()
    assert len(original_folders - set(snapshot.folders(EVENTS))) == 1
    assert sorted(row.block_number for row in read_events(snapshot).collect()) == list(
        BLOCKS[:3]
    )


def test_compaction_preserves_events_and_reduces_folder_count(spark, spread_store):
    for log_index in (1, 2):
        with spread_store.transaction() as transaction:
            write_events(
                transaction,
                create_events_df(spark, [(10, log_index, TRANSFER, A, B, 1)]),
            )
    before = spread_store.snapshot()
    compact_events(spread_store)
    after = spread_store.snapshot()
    assert rows(read_events(after)) == rows(read_events(before))
    assert len(after.folders(EVENTS)) == 3 < len(before.folders(EVENTS))
    assert len(spread_store.superseded_folders()) == len(before.folders(EVENTS))
    assert spread_store.superseded_folders(keep_versions=2) == []
