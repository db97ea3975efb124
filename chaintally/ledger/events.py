"""Typed parsers for the event table.

Each parser filters to the valid rows of one event type, parses the JSON payload once and returns
its arguments as columns, with addresses lowercased. Rows with a missing or invalid argument are
dropped; use ``analytics.audits.malformed_payloads`` to list them.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, lit, lower, max_by, struct, when

from chaintally import abi
from chaintally.abi import EventDefinition, ArgumentType
from chaintally.functions import json_text
from chaintally.functions.amounts import (
    DECIMAL,
    Precision,
    is_digits,
    without_leading_zeros,
)
from chaintally.functions.hex_text import is_address, is_word
from chaintally.operators.keyed import union_by_name

# Canonical event ordering: "first", "last" and "before" always refer to this sort order.
CHAIN_ORDER = ("block_number", "log_index", "id")

ARGUMENT_VALIDATORS = {
    ArgumentType.ADDRESS: is_address,
    ArgumentType.AMOUNT: is_digits,
    ArgumentType.WORD: is_word,
}

_ENVELOPE_COLUMNS = (
    *CHAIN_ORDER,
    "block_timestamp",
    "block_hash",
    "transaction_hash",
    "event_type",
)


def chain_position() -> Column:
    """Return a row's position in chain order as a comparable struct."""
    return struct(*CHAIN_ORDER)


def last_by_position(value: Column) -> Column:
    """Return an aggregate expression for the last non-null value in chain order."""
    return max_by(value, when(isnotnull(value), chain_position()))


def parse_valid_events(
    events: DataFrame, event: EventDefinition, *names: str
) -> DataFrame:
    """Return valid ``event`` rows, with their arguments as string columns aliased to ``names``."""
    matches_event_type, parsed_cols, is_valid, lowercase_cols = _build_parse_columns(
        event, names
    )
    return (
        events.filter(matches_event_type)
        .select(*parsed_cols)
        .filter(is_valid)
        .withColumns(lowercase_cols)
    )


@cache
def _build_parse_columns(
    event: EventDefinition, names: tuple[str, ...]
) -> tuple[Column, list[Column], Column, dict[str, Column]]:
    payload = json_text.extract_json_fields(
        col("args"), *(argument.name for argument in event.arguments)
    )
    parsed_cols = [
        *map(col, _ENVELOPE_COLUMNS),
        expr("lower(address) AS contract"),
        payload.alias(*names),
    ]
    is_valid, lowercase_cols = lit(True), {}
    for name, argument in zip(names, event.arguments, strict=True):
        is_valid &= ARGUMENT_VALIDATORS[argument.kind](col(name))
        if argument.kind is not ArgumentType.AMOUNT:
            lowercase_cols[name] = lower(name)
    return col("event_type") == event.name, parsed_cols, is_valid, lowercase_cols


def transfers(events: DataFrame, precision: Precision = DECIMAL) -> DataFrame:
    """Parse Transfer events into ``sender``, ``receiver`` and ``value``."""
    df = parse_valid_events(events, abi.TRANSFER, "sender", "receiver", "value")
    return df.withColumn("value", precision.parse("value"))


def get_payments(events: DataFrame) -> DataFrame:
    """Return transfers with a positive value, excluding self-transfers."""
    return transfers(events).filter("value > 0 AND sender != receiver")


def parse_delegation_changes(events: DataFrame) -> DataFrame:
    """Parse ``delegator``, ``prior_delegate`` (as emitted) and the new ``delegate``."""
    return parse_valid_events(
        events, abi.DELEGATE_CHANGED, "delegator", "prior_delegate", "delegate"
    )


def parse_power_changes(events: DataFrame, as_text: bool = False) -> DataFrame:
    """Parse ``delegate_address``, ``previous_power`` and the new ``voting_power``, as emitted.

    If ``as_text`` is set, amounts remain integer strings, which are exact at any size.
    """
    amount_cols = ("previous_power", "voting_power")
    convert = without_leading_zeros if as_text else DECIMAL.parse
    df = parse_valid_events(
        events, abi.DELEGATE_VOTES_CHANGED, "delegate_address", *amount_cols
    )
    return df.withColumns({name: convert(name) for name in amount_cols})


def parse_approvals(events: DataFrame) -> DataFrame:
    """Parse Approval events into ``owner``, ``spender`` and ``approved``.

    ``approved`` remains a string because it is often 2^256 - 1.
    """
    df = parse_valid_events(events, abi.APPROVAL, "owner", "spender", "approved")
    return df.withColumn("approved", without_leading_zeros("approved"))


def parse_claims(events: DataFrame) -> DataFrame:
    """Parse airdrop Claim events into ``claimant`` and the ``claimed`` amount."""
    df = parse_valid_events(events, abi.CLAIM, "claimant", "claimed")
    return df.withColumn("claimed", DECIMAL.parse("claimed"))


def to_double_entries(
    transfers_df: DataFrame, precision: Precision = DECIMAL
) -> DataFrame:
    """Explode each transfer into two ledger entries in a single scan.

    Entries have ``address``, ``counterparty``, ``is_credit`` and ``change`` columns. The sender's
    entry is a debit with a negative change, and the receiver's is a credit.
    """
    entries = transfers_df.selectExpr(
        "*",
        """inline(array(
            struct(sender AS address, receiver AS counterparty, false AS is_credit),
            struct(receiver AS address, sender AS counterparty, true AS is_credit)))""",
    )
    value = col("value")
    change = when(col("is_credit"), value).otherwise(precision.negate(value))
    return entries.withColumn("change", change).drop("sender", "receiver")


def build_account_entries(events: DataFrame) -> DataFrame:
    """Union balance ``change``, ``delegate`` and ``voting_power`` updates, keyed by address."""
    return union_by_name(
        to_double_entries(transfers(events)),
        parse_delegation_changes(events).withColumnRenamed("delegator", "address"),
        parse_power_changes(events).withColumnRenamed("delegate_address", "address"),
    )
