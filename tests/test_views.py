"""Tests for building, publishing and merging the six views, using a hand-computed ledger."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chaintally.abi import TRANSFER
from chaintally.functions.amounts import (
    DECIMAL,
    MAX_AMOUNT,
    WIDE,
    cast_decimals_to_string,
)
from chaintally.ledger import balances, incremental, views
from chaintally.ledger.events import transfers
from chaintally.plans.defaults import STORED_TOKEN, stored_events
from tests.small_ledger import ENTRIES, A, B, assert_views
from tests.support import (
    address,
    fetch_duckdb_rows,
    create_events_df,
    get_executed_plan,
    sort_records,
    rows,
)


@pytest.mark.parametrize("precision", [DECIMAL, WIDE], ids=["decimal", "wide"])
def test_small_ledger_views_match_expected_rows(spark, store, precision):
    now = datetime(2024, 2, 1, tzinfo=UTC)
    snapshot = views.refresh_views(
        store, precision, now, create_events_df(spark, reversed(ENTRIES))
    )
    assert_views(snapshot)
    for view_name in ("delegate_power", "current_delegate_power"):
        assert set(rows(snapshot.read(view_name).select("last_refreshed"))) == {(now,)}


@pytest.mark.parametrize("precision", [DECIMAL, WIDE], ids=["decimal", "wide"])
def test_skewed_account_is_summed_across_partitions_without_extra_shuffle(
    spark, as_if_large, precision
):
    blocks = range(0, 600_000, 20_000)
    events_df = create_events_df(
        spark, [(b, 0, TRANSFER, address(b + 9), A, 2) for b in blocks]
    )
    history_df = balances.compute_sorted_balance_history(
        transfers(events_df, precision), precision=precision
    )
    post_shuffle_plan, _ = get_executed_plan(history_df).split(
        "Exchange rangepartitioning"
    )
    assert "Window" in post_shuffle_plan and "Exchange" not in post_shuffle_plan
    partition_assignments = history_df.selectExpr(
        "address", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in partition_assignments if row.address == A}) > 1
    balances_df = views.token_balances(events_df, precision).filter(f"address = '{A}'")
    assert rows(balances_df) == sort_records(
        (A, b, str(2 * n), n) for n, b in enumerate(blocks, 1)
    )


def test_current_balances_scan_history_once(spark):
    events_df = create_events_df(spark, ENTRIES)
    scope = ["contract"]
    # Synthetic data: copies of the events with a null contract, which produce no output rows.
    null_contract_df = events_df.replace(STORED_TOKEN, None, "address")
    current_df = views.get_latest_balances(
        views.token_balances(events_df.union(null_contract_df), WIDE, scope), scope
    )
    assert rows(current_df) == rows(
        views.current_token_balances(events_df, WIDE, scope)
    )
    assert get_executed_plan(current_df).count("FileScan") == 1


def test_failed_refresh_preserves_existing_views(spark, store):
    views.refresh_views(store, DECIMAL, events=create_events_df(spark, ENTRIES))
    overflow_df = create_events_df(spark, [(200, 0, TRANSFER, A, B, MAX_AMOUNT)])
    with pytest.raises(Exception, match="wide precision"):
        views.refresh_views(store, DECIMAL, events=overflow_df)
    assert_views(store.snapshot())


def test_view_with_duplicate_key_is_not_published(spark, store):
    current_df = views.current_token_balances(create_events_df(spark, ENTRIES), DECIMAL)
    duplicate_key_df = current_df.union(current_df.filter(current_df.address == B))
    with pytest.raises(
        views.DuplicateKeyError, match=B
    ), store.transaction() as transaction:
        views.write_view(transaction, "current_token_balances", duplicate_key_df)
    assert store.snapshot().version == 0


def test_views_are_written_sorted_by_unique_key(spark, store, sample_dir, as_if_large):
    snapshot = views.refresh_views(
        store, DECIMAL, events=stored_events(spark, sample_dir)
    )
    for view_name, key_columns in views.UNIQUE_KEYS.items():
        [folder] = snapshot.folders(view_name)
        files = map(
            pq.ParquetFile,
            sorted(Path(store.root, view_name, folder).glob("*.parquet")),
        )
        keys = [
            [row[column] for column in key_columns]
            for file in files
            for row in file.read().to_pylist()
        ]
        assert keys and keys == sorted(keys), view_name


def test_incremental_merge_matches_full_recompute(spark, store, untidy_dir):
    loads = incremental.split_loads_by_year(stored_events(spark, untidy_dir))
    assert [load_id for load_id, _ in loads] == ["2022", "2023", "undated"]
    merge_results = [
        incremental.merge_load(store, *load) for load in [*loads, loads[0]]
    ]
    assert merge_results == [True, True, True, False]
    assert rows(
        cast_decimals_to_string(incremental.read_current_state(store.snapshot()))
    ) == fetch_duckdb_rows(
        untidy_dir,
        "SELECT address, current_balance, latest_block_number, delegate, voting_power"
        " FROM account_overview",
    )
