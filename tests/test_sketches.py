"""Compare sketch-based estimates with exact results."""

import itertools
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from chaintally.abi import TRANSFER
from chaintally.analytics import sketches
from chaintally.functions.hex_text import ZERO_ADDRESS
from chaintally.plans import estimates
from tests.support import address, fetch_duckdb_rows

DATED_TRANSFERS_SQL = """(SELECT *, make_timestamp(1000000 * block_timestamp)::DATE AS day
            FROM transfers WHERE block_timestamp IS NOT NULL)"""
TRANSFER_ACCOUNTS_SQL = """(SELECT contract, copies, unnest([args ->> 'from', args ->> 'to']) AS account
            FROM log_events WHERE event_type = 'Transfer')"""


@pytest.fixture(params=["untidy_dir", "large_sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


def test_active_account_estimates_are_within_tolerance(spark, data_dir):
    days = fetch_duckdb_rows(
        data_dir,
        f"SELECT day, count(*), list(sender) || list(receiver) FROM {DATED_TRANSFERS_SQL} GROUP BY day",
    )
    expected = {}
    for day, count, accounts in days:
        trailing = set().union(
            *(active for other, _, active in days if 0 <= (day - other).days < 30)
        )
        expected[day] = (
            count,
            approx_count(len(set(accounts))),
            approx_count(len(trailing)),
        )
    actual = estimates.approx_active_accounts(spark, data_dir).collect()
    assert {row.day: row[1:] for row in actual} == expected


def test_transfer_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""SELECT date_trunc('month', day)::DATE, list(value / 1e18 ORDER BY value)
              FROM {DATED_TRANSFERS_SQL} GROUP BY ALL"""
    amounts = dict(fetch_duckdb_rows(data_dir, sql))
    actual = estimates.approx_transfer_quantiles(spark, data_dir).collect()
    assert {row.month: row.transfers for row in actual} == {
        m: len(v) for m, v in amounts.items()
    }
    for row, (name, quantile) in itertools.product(actual, sketches.QUANTILES.items()):
        min_rank = bisect_left(amounts[row.month], row[name] * (1 - 1e-9)) + 1
        max_rank = bisect_right(amounts[row.month], row[name] * (1 + 1e-9))
        tol = 0.005 * row.transfers + 1
        assert (
            min_rank <= max_rank
            and min_rank - tol <= quantile * row.transfers <= max_rank + tol
        )


def test_frequent_accounts_match_exact_counts(spark, data_dir):
    counts = Counter(
        dict(
            fetch_duckdb_rows(
                data_dir,
                f"SELECT account, sum(copies)::INT FROM {TRANSFER_ACCOUNTS_SQL} GROUP BY 1",
            )
        )
    )
    total = counts.total()
    expected = {
        (account, n, total) for account, n in counts.items() if 500 * n >= total
    }
    assert (
        set(map(tuple, estimates.approx_busiest_accounts(spark, data_dir).collect()))
        == expected
    )


def test_token_audience_overlap_is_within_tolerance(spark, data_dir):
    sql = f"""SELECT contract, list(account) FROM {TRANSFER_ACCOUNTS_SQL} JOIN token_contracts USING (contract)
              WHERE account <> '{ZERO_ADDRESS}' GROUP BY contract"""
    audiences = [
        (contract, set(accounts))
        for contract, accounts in fetch_duckdb_rows(data_dir, sql)
    ]
    actual = estimates.approx_token_audience_overlap(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (a, b): (
            approx_count(len(x | y)),
            pytest.approx(len(x & y) / len(x | y), abs=0.03),
        )
        for (a, x), (b, y) in itertools.combinations(audiences, 2)
    }


def test_token_audience_overlap_when_cardinality_exceeds_sketch_size(spark):
    logs_df = spark.range(240_000).selectExpr(
        f"if(id < 120000, '{address(1)}', '{address(2)}') AS address",
        "'0x' || sha2(string(id % 180000), 256) AS transaction_hash",
        f"array('{TRANSFER.signature}', transaction_hash, transaction_hash) AS topics",
        "transaction_hash AS data",
        "transaction_hash AS block_hash",
        "id AS block_number",
        "0 AS transaction_index",
        "0 AS log_index",
    )
    [pair] = sketches.approx_token_audience_overlap(
        logs_df, [address(1), address(2)]
    ).collect()
    assert pair[2:] == (approx_count(180_000), pytest.approx(1 / 3, abs=0.03))
