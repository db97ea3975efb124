"""Tests for reads from a published index, using the small ledger with hand-computed results."""

from collections import Counter

import pytest

from chaintally.abi import DELEGATE_VOTES_CHANGED, TRANSFER
from chaintally.analytics.index_health import check_index_health
from chaintally.functions.amounts import DECIMAL, MAX_AMOUNT
from chaintally.ingest.indexer import index_token
from chaintally.ledger import serving, views
from chaintally.operators.small import literal_table
from chaintally.plans import serving as plans
from chaintally.plans import statements
from chaintally.plans.defaults import NEW_TOKEN, STORED_TOKEN
from chaintally.sources import schemas
from chaintally.sources.logs import ExportSource
from chaintally.sources.store import Snapshot, Store
from tests.small_ledger import ENTRIES, A, B, C, E, N, X, Y, Z
from tests.support import (
    run_duckdb,
    create_events_df,
    get_executed_plan,
    header,
    log_row,
    rows,
    table,
    word,
)


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> Snapshot:
    store = Store(spark, str(tmp_path_factory.mktemp("published")))
    return views.refresh_views(store, DECIMAL, events=create_events_df(spark, ENTRIES))


def create_accounts_df(spark, *addresses):
    return literal_table(spark, [(address,) for address in addresses], "address string")


def test_lookup_view_filters_by_keys_and_ranges(spark, published):
    def lookup_ids(keys_df=None, **ranges) -> list[int]:
        history_df = serving.lookup_view(published, "token_balances", keys_df, **ranges)
        return sorted(row.unique_id for row in history_df.collect())

    assert lookup_ids(
        create_accounts_df(spark, A, A, B, None), block_number=(101, 102)
    ) == [4, 6]
    assert lookup_ids(balance=(5, 30)) == [5, 6, 7, 8]
    assert lookup_ids(balance=(5 - N, 0)) == [2, 9]
    assert lookup_ids(balance=(-(10**80), 4 - N)) == [1]


def test_lookup_keys_are_pushed_down(spark, published):
    result_df = serving.lookup_view(
        published, "current_token_balances", create_accounts_df(spark, A, B)
    )
    assert "PushedFilters: [In(address" in get_executed_plan(result_df)


def test_get_account_details(spark, published):
    accounts_df = create_accounts_df(spark, B.upper(), B, Y, None, "nobody")
    assert rows(
        serving.get_account_details(spark, published.store.root, accounts_df)
    ) == [
        (B, "balance", 100, None, None, None, "30"),
        (B, "balance", 102, None, None, None, "30"),
        (B, "delegate", None, None, Y, None, "30"),
        (B, "rank", None, None, None, 2, "30"),
        (Y, "delegator", None, None, B, None, "30"),
        (Y, "delegator", None, None, E, None, "0"),
        (Y, "power", 102, 5, None, None, "30"),
    ]


def test_sql_raises_on_decimal_overflow_but_sorts_wide_amounts(spark, store):
    transfers = [(Z, A, MAX_AMOUNT), (B, C, 9), (E, X, 10), (Y, C, 11)]
    events_df = create_events_df(
        spark, [(1, n, TRANSFER, *args) for n, args in enumerate(transfers)]
    )
    snapshot = views.refresh_views(store, events=events_df)
    with pytest.raises(Exception, match="more than 38 digits"):
        serving.query_views(
            snapshot, "SELECT max(balance) FROM token_balances"
        ).collect()
    sorted_df = serving.query_views(
        snapshot, "SELECT address FROM token_balances ORDER BY balance_order"
    )
    assert [row.address for row in sorted_df.collect()] == [Z, Y, E, B, X, C, A]


def test_change_feed_reflects_removed_event(spark, published, store):
    remaining_df = create_events_df(
        spark, [entry for entry in ENTRIES if entry[:2] != (101, 0)]
    )
    feed_df = serving.publish_changes(
        published, views.refresh_views(store, events=remaining_df), store
    )
    updated_balance = str(N - 35)
    assert rows(
        feed_df.select("view_name", "change", "address", "amount", "holder_rank")
    ) == [
        ("current_delegations", "update", A, updated_balance, None),
        ("current_token_balances", "delete", C, "30", None),
        ("current_token_balances", "update", A, updated_balance, None),
        ("token_balances", "delete", C, "30", None),
        ("token_balances", "update", A, updated_balance, None),
        ("top_1000_holders", "delete", C, "30", 3),
        ("top_1000_holders", "update", A, updated_balance, 1),
    ]


def test_applying_change_feed_to_old_views_reproduces_new_views(spark, sample_dir):
    def compute_view_rows(condition: str) -> Counter:
        sql = statements.statement("refresh_views")
        filtered_sql = sql.replace(
            "chain_events", f"(FROM chain_events WHERE {condition})"
        )
        return Counter(
            (*row[:5], row[5] if row[0] == "top_1000_holders" else None, *row[6:])
            for row in rows(run_duckdb(sample_dir, filtered_sql))
        )

    def get_key(row: tuple) -> tuple:
        key_indexes = {
            "token_balances": (1, 2),
            "delegate_power": (1, 2, 3),
            "top_1000_holders": (5,),
        }
        return row[0], *(row[index] for index in key_indexes.get(row[0], (1,)))

    replica = {
        get_key(row): row
        for row in compute_view_rows("epoch(created_at) < epoch(DATE '2024-01-01')")
    }
    for view, change_type, *values in rows(plans.view_change_feed(spark, sample_dir)):
        row = (view, *values)
        previous_row = replica.pop(get_key(row), None)
        assert change_type == {None: "insert", row: "delete"}.get(
            previous_row, "update"
        )
        if change_type != "delete":
            replica[get_key(row)] = row
    assert Counter(replica.values()) == compute_view_rows("true")


def test_index_health_with_one_indexed_token(spark, store):
    faulty_logs = [
        log_row(105, 0, TRANSFER, E, C, MAX_AMOUNT),
        log_row(106, 0, DELEGATE_VOTES_CHANGED, X, 1, N - 65, block_hash=word("fork")),
    ]
    logs_df = table(
        spark, schemas.RAW_LOGS, [*(log_row(*entry) for entry in ENTRIES), *faulty_logs]
    )
    headers_df = table(spark, schemas.BLOCK_HEADERS, map(header, range(101, 107)))
    index_token(STORED_TOKEN, 100, ExportSource(logs_df, headers_df), store)
    version = store.snapshot().version
    tokens_df = literal_table(spark, [(STORED_TOKEN,), (NEW_TOKEN,)], "contract string")
    assert rows(check_index_health(spark, store.root, headers_df, tokens_df)) == [
        (NEW_TOKEN, 0, 0, 0, 0, 0, 0),
        (STORED_TOKEN, len(ENTRIES) + 2, 4, 1, 1, 1, 1),
    ]
    assert store.snapshot().version == version
