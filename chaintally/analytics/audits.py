"""Data quality checks for missing, duplicate and malformed rows in an event table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    isnull,
    lit,
    when,
)

from chaintally.abi import TOKEN_EVENTS, EventDefinition
from chaintally.functions import json_text
from chaintally.functions.amounts import zero_if_null
from chaintally.functions.hex_text import ZERO_ADDRESS, normalize_hash
from chaintally.ledger import balances, voting
from chaintally.ledger.events import (
    CHAIN_ORDER,
    ARGUMENT_VALIDATORS,
    parse_delegation_changes,
    parse_power_changes,
    transfers,
)
from chaintally.operators.keyed import repeated_keys, union_by_name
from chaintally.operators.running import accumulate, previous_non_null


def duplicate_keys(events: DataFrame) -> DataFrame:
    """Find duplicate event keys, log positions and voting power history keys."""
    normalized = events.withColumn(
        "transaction_hash", normalize_hash(col("transaction_hash"))
    )
    checks = {
        "event_key": (normalized, ["event_type", "transaction_hash", "log_index"]),
        "log_position": (events, ["block_number", "log_index"]),
        "delegate_power": (
            parse_power_changes(events, as_text=True),
            ["delegate_address", "block_number", "log_index"],
        ),
    }
    id_bounds = [expr("min(id) AS first_id"), expr("max(id) AS last_id")]
    duplicates = [
        repeated_keys(df, key_columns, *id_bounds).select(
            lit(name).alias("check_name"),
            concat_ws(":", *key_columns).alias("key_text"),
            "n_rows",
            "first_id",
            "last_id",
        )
        for name, (df, key_columns) in checks.items()
    ]
    return union_by_name(*duplicates)


def malformed_payloads(
    events: DataFrame, definitions: Sequence[EventDefinition] = TOKEN_EVENTS
) -> DataFrame:
    """Return rows excluded from the views, each with its first invalid argument and the reason."""

    def build_error(reason: str, argument: str | None = None) -> Column:
        argument_sql = "string(NULL)" if argument is None else f"'{argument}'"
        return expr(f"struct({argument_sql} AS argument, '{reason}' AS reason)")

    def validate_arguments(event: EventDefinition) -> Column:
        errors = []
        for argument in event.arguments:
            value = col(aliases[argument.name])
            errors.append(
                when(isnull(value), build_error("missing", argument.name)).when(
                    ~ARGUMENT_VALIDATORS[argument.kind](value),
                    build_error("invalid", argument.name),
                )
            )
        return when(event_type == event.name, coalesce(*errors))

    event_type = col("event_type")
    args = col("args")
    arg_names = sorted(
        {argument.name for event in definitions for argument in event.arguments}
    )
    aliases = {name: f"_argument{index}" for index, name in enumerate(arg_names)}
    first_error = coalesce(
        when(
            ~event_type.isin([event.name for event in definitions]),
            build_error("unknown_event"),
        ),
        when(~json_text.is_json_object(args), build_error("not_object")),
        *map(validate_arguments, definitions),
    )
    return (
        events.select(
            "*",
            json_text.extract_json_fields(args, *arg_names).alias(*aliases.values()),
        )
        .select("id", "event_type", inline(array(first_error)))
        .filter("reason IS NOT NULL")
    )


def voting_power_reconciliation(events: DataFrame) -> DataFrame:
    """Compare each delegate's reported power with the total balance of its current delegators."""
    return (
        voting.latest_power(parse_power_changes(events))
        .join(voting.aggregate_delegated_balances(events), "delegate_address", "full")
        .filter(col("delegate_address") != ZERO_ADDRESS)
        .select(
            "delegate_address",
            zero_if_null("voting_power").alias("reported_power"),
            zero_if_null("delegators").alias("delegators"),
            zero_if_null("delegated_balance").alias("delegated_balance"),
        )
        .selectExpr("*", "reported_power - delegated_balance AS difference")
    )


def event_continuity_breaks(
    events: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Find events whose reported previous value differs from the preceding event's new value.

    A mismatch indicates a missing or extra log.
    """
    common_columns = (*partition_by, "event_type", *CHAIN_ORDER)
    changes = union_by_name(
        parse_power_changes(events, as_text=True).selectExpr(
            *common_columns,
            "delegate_address AS address",
            "previous_power AS stated",
            "voting_power AS new",
        ),
        parse_delegation_changes(events).selectExpr(
            *common_columns,
            "delegator AS address",
            "prior_delegate AS stated",
            "delegate AS new",
        ),
    )
    with_previous = accumulate(
        changes,
        ["address", "event_type", *partition_by],
        CHAIN_ORDER,
        previous_id=previous_non_null("id"),
        old=previous_non_null("new"),
    )
    initial_value = f"if(event_type = 'DelegateChanged', '{ZERO_ADDRESS}', '0')"
    return with_previous.selectExpr(
        *partition_by,
        "id",
        "event_type",
        "address",
        "previous_id",
        "stated",
        f"coalesce(old, {initial_value}) AS expected",
    ).filter("stated != expected")


def overdrawn_accounts(events: DataFrame) -> DataFrame:
    """Find accounts that ended any block with a negative balance.

    This can only happen if a transfer is missing or duplicated.
    """
    return (
        balances.compute_balance_history(transfers(events))
        .groupBy("address")
        .agg(
            expr("min(if(balance < 0, block_number, NULL)) AS first_negative_block"),
            expr("count_if(balance < 0) AS negative_blocks"),
            expr("min(balance) AS lowest_balance"),
            expr("sum(change) AS current_balance"),
        )
        .filter(f"negative_blocks > 0 AND {balances.NOT_ZERO_ADDRESS}")
    )
