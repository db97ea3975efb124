"""Account-level reports: statements, FIFO lots, round-trip transfers, approvals and claims."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from chaintally.functions.amounts import AMOUNT, MAX_AMOUNT
from chaintally.functions.dates import BLOCKS_PER_DAY, BLOCKS_PER_MONTH
from chaintally.ledger.balances import NOT_ZERO_ADDRESS, compute_current_balances
from chaintally.ledger.events import (
    CHAIN_ORDER,
    parse_approvals,
    parse_claims,
    parse_delegation_changes,
    to_double_entries,
    last_by_position,
    get_payments,
    transfers,
)
from chaintally.operators.joins import join_dimension
from chaintally.operators.keyed import last_per_key, union_by_name
from chaintally.operators.ordering import accumulate_sorted
from chaintally.operators.running import (
    accumulate,
    accumulate_backwards,
    first_non_null,
    last_non_null,
    total,
)
from chaintally.operators.staging import stage


def account_statements(events: DataFrame) -> DataFrame:
    """Return a debit and a credit entry per transfer, each with the account's running balance."""
    entries = to_double_entries(transfers(events)).select(
        "address", "counterparty", *CHAIN_ORDER, "is_credit", "change"
    )
    order_by = [*CHAIN_ORDER, "is_credit"]
    return accumulate(
        entries, ["address"], order_by, balance_after=total("change")
    ).selectExpr(
        "id AS event_id",
        "if(is_credit, 'credit', 'debit') AS side",
        "address",
        "counterparty",
        "block_number",
        "change AS amount",
        "balance_after",
    )


def fifo_lot_matches(events: DataFrame) -> DataFrame:
    """Match each account's outgoing transfers to its incoming transfers in FIFO order.

    Each lot is an interval of the account's cumulative amount sent or received, in base units.
    At the start of any lot, the open sent and received lots overlap until the first of them ends.
    One ordered pass therefore finds all matches without comparing every pair of lots.
    """
    entries = (
        to_double_entries(get_payments(events))
        .filter(NOT_ZERO_ADDRESS)
        .select("address", "is_credit", *CHAIN_ORDER, "value")
    )
    running_totals = accumulate(
        entries, ["address", "is_credit"], CHAIN_ORDER, upto=total("value")
    )
    lots = running_totals.selectExpr(
        "address",
        "is_credit",
        "upto - value AS start",
        "struct(id, block_number, upto) AS lot",
    )
    open_lots = accumulate_sorted(
        lots,
        ["address"],
        ["start", "is_credit"],
        sent=last_non_null(expr("if(is_credit, NULL, lot)")),
        received=last_non_null(expr("if(is_credit, lot, NULL)")),
    )
    return open_lots.filter("sent.upto > start AND received.upto > start").selectExpr(
        "sent.id AS sent_id",
        "received.id AS received_id",
        "address",
        "least(sent.upto, received.upto) - start AS amount",
        "sent.block_number - received.block_number AS blocks_held",
    )


def round_trip_transfers(
    events: DataFrame, max_blocks: int = BLOCKS_PER_DAY
) -> DataFrame:
    """Find possible wash trades: transfers whose exact amount is returned within ``max_blocks``."""
    legs = get_payments(events).selectExpr(
        "least(sender, receiver) AS lower",
        "greatest(sender, receiver) AS upper",
        "value",
        "sender < receiver AS upward",
        *CHAIN_ORDER,
    )
    with_next_legs = accumulate_backwards(
        legs,
        ["upper", "lower", "value"],
        CHAIN_ORDER,
        next_up=last_non_null(expr("if(upward, struct(id, block_number), NULL)")),
        next_down=last_non_null(expr("if(upward, NULL, struct(id, block_number))")),
    )
    return (
        with_next_legs.withColumn("back", expr("if(upward, next_down, next_up)"))
        .selectExpr(
            "id",
            "if(upward, lower, upper) AS from_address",
            "if(upward, upper, lower) AS to_address",
            "value AS amount",
            "back.id AS return_id",
            "back.block_number - block_number AS blocks_apart",
        )
        .filter(col("blocks_apart") <= max_blocks)
    )


def open_approvals(events: DataFrame) -> DataFrame:
    """Return unrevoked approvals and how much of the owner's balance each exposes.

    ``approved`` is a string. Spending is not deducted, since transfers do not identify the spender.
    """
    key_columns = ["owner", "spender"]
    approvals = parse_approvals(events).select(*key_columns, "approved", *CHAIN_ORDER)
    open_approvals = last_per_key(approvals, key_columns, CHAIN_ORDER).filter(
        "approved != '0'"
    )
    holders = compute_current_balances(transfers(events)).filter("current_balance > 0")
    owner_balances = stage(holders.selectExpr("address AS owner", "current_balance"))
    # An approval that overflows the decimal type exceeds any balance; least() ignores its null.
    return join_dimension(open_approvals, owner_balances, ["owner"]).selectExpr(
        *key_columns,
        "approved",
        "block_number",
        f"approved = '{MAX_AMOUNT}' AS is_unlimited",
        f"least(try_cast(approved AS {AMOUNT}), coalesce(current_balance, 0)) AS exposed",
    )


def airdrop_claim_outcomes(
    events: DataFrame, horizon: int = BLOCKS_PER_MONTH
) -> DataFrame:
    """Return each claimant's delegate at claim time, first send afterwards and later balances."""
    timeline = union_by_name(
        parse_claims(events).selectExpr("claimant AS address", *CHAIN_ORDER, "claimed"),
        parse_delegation_changes(events).selectExpr(
            "delegator AS address", *CHAIN_ORDER, "delegate"
        ),
        to_double_entries(transfers(events)).selectExpr(
            "address",
            *CHAIN_ORDER,
            "change",
            "change < 0 AND counterparty != address AS pays",
        ),
    )
    # claim_block is null on rows before an account's first claim.
    first_claim_block = first_non_null(expr("if(claimed IS NULL, NULL, block_number)"))
    return (
        accumulate(timeline, ["address"], CHAIN_ORDER, claim_block=first_claim_block)
        .withColumn("age", expr("coalesce(block_number - claim_block, -1)"))
        .groupBy(expr("address AS claimant"))
        .agg(
            expr("sum(claimed) AS claimed"),
            expr("max(claim_block) AS claim_block"),
            last_by_position(expr("if(age <= 0, delegate, NULL)")).alias(
                "delegate_at_claim"
            ),
            expr("min(if(pays AND age >= 0, block_number, NULL)) AS first_send_block"),
            expr(
                f"coalesce(sum(if(age <= {horizon:d}, change, 0)), 0) AS balance_after_month"
            ),
            expr("coalesce(sum(change), 0) AS current_balance"),
        )
        .filter("claimed IS NOT NULL")
    )
