"""Test every report against hand-computed results for a small ledger.

Closing balances for each block with a balance change:

    block      100  101  2000  300000  300001  600000
    A           65   65    25     -15      15      15
    B           30   30    70      70      40       0
    C            5    0     0      40      40      75
    zero      -100  -95   -95     -95     -95     -90

The months of 1970 close at blocks 2000, 300001 and 600000, and the snapshots are taken at blocks
50, 2000 and 300000.
"""

from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.abi import APPROVAL, CLAIM, TRANSFER
from chaintally.abi import DELEGATE_CHANGED as DELEGATES
from chaintally.abi import DELEGATE_VOTES_CHANGED as VOTES
from chaintally.functions.amounts import MAX_AMOUNT
from chaintally.plans.catalog import all_plans
from chaintally.plans.defaults import NEW_TOKEN, STORED_TOKEN
from chaintally.sources import schemas
from tests.small_ledger import A, B, C, E, X, Y, Z
from tests.support import (
    address,
    event_row,
    get_executed_plan,
    header,
    log_row,
    sort_records,
    rows,
    word,
)

# An event's id is its index in this list. Every three consecutive log indexes share a transaction.
LEDGER = [
    (100, 0, TRANSFER, Z, A, 100),
    (100, 1, CLAIM, A, 100),
    (100, 2, TRANSFER, A, B, 30),
    (100, 3, TRANSFER, A, C, 5),
    (100, 4, DELEGATES, A, Z, X),
    (100, 5, VOTES, X, 0, 65),
    (101, 0, TRANSFER, C, Z, 5),
    (101, 1, APPROVAL, B, C, MAX_AMOUNT),
    (101, 2, APPROVAL, C, A, 7),
    (2000, 0, TRANSFER, A, B, 40),
    (2000, 1, VOTES, X, 65, 25),
    (2000, 3, DELEGATES, B, Z, Y),
    (2000, 4, VOTES, Y, 0, 70),
    (2500, 0, DELEGATES, B, Y, Z),
    (2500, 3, VOTES, Y, 69, 0),
    (300_000, 0, TRANSFER, A, C, 40),
    (300_001, 0, TRANSFER, B, A, 30),
    (300_001, 1, DELEGATES, C, Z, C),
    (300_001, 2, VOTES, C, 0, 40),
    (600_000, 0, TRANSFER, B, C, 40),
    (600_000, 1, TRANSFER, C, Z, 5),
    (600_000, 2, VOTES, C, 40, 75),
    (600_000, 3, TRANSFER, A, C, 1),
    (600_000, 4, TRANSFER, C, A, 1),
    (600_000, 4, CLAIM, "nobody", 1),
]
JAN, FEB, MAR = (date(1970, month, 1) for month in (1, 2, 3))
DAYS = (JAN, date(1970, 2, 11), date(1970, 3, 25))
INACTIVE_TOKEN = address(77)


def make_records(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


TABLES = {
    "chain_events": [
        event_row(*entry, id=event_id) for event_id, entry in enumerate(LEDGER)
    ],
    "block_headers": [header(block) for block in (100, 2000, 300_001, 600_000)],
    "raw_logs": [
        log_row(*LEDGER[23]),
        log_row(600_000, 9, TRANSFER, Z, E, 10),
        log_row(600_001, 0, TRANSFER, Z, B, 10),
        log_row(
            100,
            7,
            TRANSFER,
            Z,
            A,
            MAX_AMOUNT,
            address=NEW_TOKEN,
            block_hash=word("fork"),
        ),
        log_row(2000, 7, TRANSFER, Z, A, MAX_AMOUNT, address=NEW_TOKEN),
    ],
    "token_contracts": make_records(
        "contract symbol decimals start_block",
        (STORED_TOKEN, "S", 1, 0),
        (NEW_TOKEN, "N", None, 101),
        (INACTIVE_TOKEN, None, 0, 0),
    ),
    "vote_snapshots": make_records(
        "snapshot_id block_number", (1, 50), (2, 2000), (3, 300_000)
    ),
    "account_probes": make_records(
        "probe_id address block_number",
        (1, A, 99),
        (2, A.upper(), 1999),
        (3, C, 10**9),
        (4, Y, 2000),
        (5, "nobody", 101),
        (6, A, None),
    ),
    "account_labels": make_records(
        "address category", (A, "trader"), (A, "bot"), (B, None)
    ),
    "range_requests": make_records(
        "request_id event_type contract from_block to_block",
        (1, "Transfer", STORED_TOKEN.upper(), 2000, 300_000),
        (2, "Claim", None, None, 100),
        (3, None, None, 9, 1),
    ),
    "payload_searches": make_records(
        "search_id has_keys has_pairs",
        (1, ["spender"], None),
        (
            2,
            ["from"],
            make_records("arg_name arg_value", ("to", C.upper()), ("value", "40")),
        ),
        (3, None, make_records("arg_name arg_value", ("value", str(MAX_AMOUNT - 1)))),
    ),
}

EXPECTED = {
    "balances_at": [
        (1, "0", None),
        (2, "65", 100),
        (3, "75", 600_000),
        (4, "0", None),
        (5, None, None),
        (6, None, None),
    ],
    "voting_power_at": [
        (1, "0", None),
        (2, "0", None),
        (3, "75", 600_000),
        (4, "70", 2000),
        (5, None, None),
        (6, None, None),
    ],
    "total_supply_at": [
        (1, "0", "0", "0"),
        (2, "100", "5", "95"),
        (3, "100", "10", "90"),
        (4, "100", "5", "95"),
        (5, "100", "5", "95"),
        (6, None, None, None),
    ],
    "lookup_accounts": [
        (A, "15", 600_000, 2, X, None, 0),
        (C, "75", 600_000, 1, C, "75", 1),
        (Y, None, None, None, None, "0", 0),
    ],
    "balance_ranges": [
        (1, A, 2, "65", "-15", "-15", "25"),
        (1, B, 1, "30", "70", "70", "70"),
        (1, C, 1, "0", "40", "40", "40"),
        (2, Z, 1, "0", "-100", "-100", "-100"),
        (2, A, 1, "0", "65", "65", "65"),
        (2, B, 1, "0", "30", "30", "30"),
        (2, C, 1, "0", "5", "5", "5"),
    ],
    "filter_events": [
        (
            request_id,
            n,
            LEDGER[n][2].name,
            *LEDGER[n][:2],
            TABLES["chain_events"][n]["args"],
        )
        for request_id, n in ((1, 9), (1, 15), (2, 1))
    ],
    "search_args": [
        (1, 7, "Approval", 101),
        (1, 8, "Approval", 101),
        (2, 15, "Transfer", 300_000),
        (2, 19, "Transfer", 600_000),
    ],
    "snapshot_holders": [
        (2, A, "25", X),
        (2, B, "70", Y),
        (3, B, "70", Z),
        (3, C, "40", None),
    ],
    "snapshot_voting_power": [
        (2, Y, "70", 1, 70 / 95),
        (2, X, "25", 2, 25 / 95),
        (3, X, "25", 1, 1.0),
    ],
    "snapshot_vote_concentration": [
        (1, 0, "0", None, None, None),
        (2, 2, "95", 1.0, 1, (70**2 + 25**2) / 95**2),
        (3, 1, "25", 25 / 95, 1, 1.0),
    ],
    "top_holder_changes": [
        (2, B, 1, None, "entered", "70"),
        (2, A, 2, None, "entered", "25"),
        (3, B, 1, 1, "stayed", "0"),
        (3, C, 2, None, "entered", "40"),
        (3, A, None, 2, "left", "-40"),
    ],
    "borrowed_votes": [(2, Y, "0", "70", "0")],
    # Blocks 50 to 300000 span 299,951 blocks. A holds 65 for 1,900 of them and 25 for 298,000.
    "time_weighted_balances": [
        (A, 299_900, "7573500", "25"),
        (B, 299_901, "20917070", "69"),
        (C, 2, "45", "0"),
    ],
    "voting_power_reconciliation": [
        (X, "25", 1, "15", "10"),
        (Y, "0", 0, "0", "0"),
        (C, "75", 1, "75", "0"),
    ],
    "event_continuity_breaks": [(14, VOTES.name, Y, 12, "69", "70")],
    "overdrawn_accounts": [(A, 300_000, 1, "-15", "15")],
    "duplicate_keys": [("log_position", "600000:4", 2, 23, 24)],
    "malformed_payloads": [(24, "Claim", "claimant", "invalid")],
    "daily_transfer_activity": [
        (DAYS[0], 5, "180", 3, 4, 4, "30"),
        (DAYS[1], 2, "70", 2, 2, 0, "30"),
        (DAYS[2], 4, "47", 3, 3, 0, "1"),
    ],
    "daily_supply_and_holders": [
        (DAYS[0], 2000, "95", 2, 2, "95"),
        (DAYS[1], 300_001, "95", 3, 2, "65"),
        (DAYS[2], 600_000, "90", 2, 2, "100"),
    ],
    "holder_concentration": [(2, "90", 60 / 180, 1.0, 1.0, 1.0, 1)],
    "holder_rich_list": [
        (C, 1, "0.000000000000000075", 75 / 90, 75 / 90),
        (A, 2, "0.000000000000000015", 15 / 90, 1.0),
    ],
    "holder_cohort_retention": [
        (JAN, JAN, 2, 2, "95"),
        (JAN, FEB, 2, 2, "55"),
        (JAN, MAR, 2, 1, "15"),
        (FEB, FEB, 1, 1, "40"),
        (FEB, MAR, 1, 1, "75"),
    ],
    "holding_periods": [
        (A, 100, 300_000, "65", 100),
        (A, 300_001, None, "15", 300_001),
        (B, 100, 600_000, "70", 2000),
        (C, 100, 101, "5", 100),
        (C, 300_000, None, "75", 600_000),
    ],
    # A receives lots of 100, 30 and 1, and its fourth outgoing transfer spans the first two.
    "fifo_lot_matches": [
        (2, 0, A, "30", 0),
        (3, 0, A, "5", 0),
        (9, 0, A, "40", 1900),
        (15, 0, A, "25", 299_900),
        (15, 16, A, "15", -1),
        (22, 16, A, "1", 299_999),
        (16, 2, B, "30", 299_901),
        (19, 9, B, "40", 598_000),
        (6, 3, C, "5", 1),
        (20, 15, C, "5", 300_000),
        (23, 15, C, "1", 300_000),
    ],
    "account_statements": [
        entry
        for n, sender_balance, receiver_balance in (
            (0, -100, 100),
            (2, 70, 30),
            (3, 65, 5),
            (6, 0, -95),
            (9, 25, 70),
            (15, -15, 40),
            (16, 40, 15),
            (19, 0, 80),
            (20, 75, -90),
            (22, 14, 76),
            (23, 75, 15),
        )
        for block, _, _, sender, receiver, value in [LEDGER[n]]
        for entry in (
            (n, "debit", sender, receiver, block, str(-value), str(sender_balance)),
            (n, "credit", receiver, sender, block, str(value), str(receiver_balance)),
        )
    ],
    "monthly_category_flows": [
        (JAN, "zero", "bot", 1, "100", 1),
        (JAN, "bot", "unlabelled", 3, "75", 1),
        (JAN, "unlabelled", "zero", 1, "5", 1),
        (FEB, "bot", "unlabelled", 1, "40", 1),
        (FEB, "unlabelled", "bot", 1, "30", 1),
        (MAR, "unlabelled", "unlabelled", 1, "40", 1),
        (MAR, "unlabelled", "zero", 1, "5", 1),
        (MAR, "bot", "unlabelled", 1, "1", 1),
        (MAR, "unlabelled", "bot", 1, "1", 1),
    ],
    "round_trip_transfers": [(22, A, C, "1", 23, 0)],
    "open_approvals": [
        (B, C, str(MAX_AMOUNT), 101, True, "0"),
        (C, A, "7", 101, False, "7"),
    ],
    "airdrop_claim_outcomes": [(A, "100", 100, X, 100, "25", "15")],
    "delegation_counts": [(X, 1, 1), (Z, 1, 0), (C, 1, 1)],
    "delegate_leaderboard": [
        (C, 1, "75", 0.75, 1, 1, "35"),
        (X, 2, "25", 0.25, 1, 1, "0"),
    ],
    "top_delegators": [(X, 1, A, "15", 1.0), (C, 1, C, "75", 1.0)],
    "delegation_intervals": [
        (A, 1, X, 100, 1200, None, 1),
        (B, 1, Y, 2000, 24_000, 2500, 1),
        (B, 2, Z, 2500, 30_000, None, 1),
        (C, 1, C, 300_001, 3_600_012, None, 1),
    ],
    "redelegation_flows": [
        (Z, X, 1, 1, "65"),
        (Z, Y, 1, 1, "70"),
        (Y, Z, 1, 1, "70"),
        (Z, C, 1, 1, "40"),
    ],
    "monthly_delegate_power": [
        (X, JAN, "25", "25"),
        (X, FEB, "25", "0"),
        (X, MAR, "25", "0"),
        (Y, JAN, "70", "70"),
        (Y, FEB, "0", "-70"),
        (Y, MAR, "0", "0"),
        (C, FEB, "40", "40"),
        (C, MAR, "75", "35"),
    ],
    "monthly_delegation_coverage": [
        (JAN, "delegated", 2, "95", 1.0),
        (FEB, "delegated", 1, "15", 15 / 95),
        (FEB, "undelegated", 1, "40", 40 / 95),
        (FEB, "self", 1, "40", 40 / 95),
        (MAR, "delegated", 1, "15", 15 / 90),
        (MAR, "self", 1, "75", 75 / 90),
    ],
    "power_change_causes": [
        (5, X, "65", 4, DELEGATES.name, A),
        (10, X, "-40", 9, "Transfer", A),
        (12, Y, "70", 11, DELEGATES.name, B),
        (14, Y, "-69", None, None, None),
        (18, C, "40", 17, DELEGATES.name, C),
        (21, C, "35", 20, "Transfer", C),
    ],
    "rebuild_delegate_power": [
        (X, 100, "65", "65"),
        (X, 2000, "25", "-40"),
        (X, 300_000, "-15", "-40"),
        (X, 300_001, "15", "30"),
        (Y, 2000, "70", "70"),
        (Y, 2500, "0", "-70"),
        (C, 300_001, "40", "40"),
        (C, 600_000, "75", "35"),
    ],
    "wide_balances": [
        (STORED_TOKEN, A, 600_000, "1"),
        (STORED_TOKEN, C, 600_000, "-1"),
        (STORED_TOKEN, E, 600_000, "10"),
        (STORED_TOKEN, Z, 600_000, "-10"),
        (STORED_TOKEN, B, 600_001, "10"),
        (STORED_TOKEN, Z, 600_001, "-20"),
        (NEW_TOKEN, A, 100, str(MAX_AMOUNT)),
        (NEW_TOKEN, Z, 100, str(-MAX_AMOUNT)),
        (NEW_TOKEN, A, 2000, str(2 * MAX_AMOUNT)),
        (NEW_TOKEN, Z, 2000, str(-2 * MAX_AMOUNT)),
    ],
    # Three logs are excluded: a duplicate of a stored event, one past the chain head, and one
    # before its token's start block.
    "token_summaries": [
        (STORED_TOKEN, "S", 12, 100, 600_000, 3, "100", "10.0"),
        (NEW_TOKEN, "N", 1, 2000, 2000, 1, str(MAX_AMOUNT), None),
        (INACTIVE_TOKEN, None, 0, None, None, 0, "0", "0"),
    ],
    "reorganized_blocks": [(100, word("fork"), word(100), 1, 1, 1)],
}


@pytest.fixture(scope="module")
def ledger_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("ledger")
    for name, records in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(schemas.BY_TABLE[name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, ledger_dir, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_records(EXPECTED[name])
    ]
    assert rows(all_plans()[name](spark, ledger_dir)) == expected


def test_event_type_and_block_range_filters_are_pushed_down(spark, ledger_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    try:
        plan = get_executed_plan(all_plans()["filter_events"](spark, ledger_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    [scan] = [line for line in plan.splitlines() if "chain_events" in line]
    filters = scan.partition("PushedFilters")[2]
    assert (
        "EqualTo(event_type,Claim)" in filters
        and "EqualTo(event_type,Transfer)" in filters
    )
    assert "GreaterThanOrEqual(block_number,2000)" in filters
