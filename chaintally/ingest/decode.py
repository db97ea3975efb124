"""Decoding raw logs into named events, with column expressions built from event definitions.

The expressions are cached per set of definitions because streaming reuses them in every batch.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    substring,
    when,
)

from chaintally.abi import (
    TOKEN_EVENTS,
    TRANSFER,
    EventArgument,
    EventDefinition,
    ArgumentType,
)
from chaintally.functions.amounts import word_to_digits
from chaintally.functions.hex_text import (
    WORD_DIGITS,
    extract_address_from_word,
    is_hex,
    is_word,
)

RAW_COLUMNS = (
    "address",
    "topics",
    "data",
    "block_number",
    "block_hash",
    "transaction_hash",
    "transaction_index",
    "log_index",
)
_ENVELOPE_EXPRS = (
    "event_type",
    "lower(address) AS address",
    "lower(transaction_hash) AS transaction_hash",
    "transaction_index",
    "block_number",
    "block_hash",
    "log_index",
)


def validate_logs(
    logs: DataFrame,
    events: Sequence[EventDefinition] = TOKEN_EVENTS,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Add each log's ``event_type`` and its first validation failure, if any, as ``reason``.

    Columns outside the raw log schema are dropped unless listed in ``extra_columns``.
    """
    layout, reason = _build_validation_columns(tuple(events))
    return logs.select(*RAW_COLUMNS, *extra_columns, layout).select(
        *RAW_COLUMNS, *extra_columns, "event_type", reason
    )


def get_rejected_logs(
    logs: DataFrame,
    events: Sequence[EventDefinition] = TOKEN_EVENTS,
    counted: bool = False,
) -> DataFrame:
    """Return each distinct invalid log with its raw columns, rejection reason and occurrence count.

    If ``counted`` is true, the input is pre-aggregated and its ``copies`` column is summed.
    """
    extra_columns, copy_count = (
        (["copies"], F.sum("copies")) if counted else ([], count("*"))
    )
    rejected = validate_logs(logs, events, extra_columns).filter("reason IS NOT NULL")
    return rejected.groupBy(*RAW_COLUMNS, "reason").agg(copy_count.alias("copies"))


def decode_logs(
    logs: DataFrame,
    events: Sequence[EventDefinition] = TOKEN_EVENTS,
    keep_rejected: bool = False,
) -> DataFrame:
    """Decode valid logs into normalized event rows, with their arguments as JSON.

    Logs are not deduplicated. Amounts are unquoted JSON integers, exact to 256 bits. With
    ``keep_rejected``, invalid logs are kept with a null event type and the raw log in ``rejected``.
    """
    with_values = _with_decoded_values(logs, tuple(events), keep_rejected)
    decoded = with_values.withColumn("args", _build_args_json(tuple(events)))
    return decoded.selectExpr(
        *_ENVELOPE_EXPRS, "args", *(["rejected"] if keep_rejected else [])
    )


def decode_transfers(logs: DataFrame) -> DataFrame:
    """Decode valid Transfer logs into ``sender``, ``receiver`` and ``value`` (an integer string)."""
    argument_aliases = zip(TRANSFER.arguments, ("sender", "receiver", "value"))
    value_exprs = [
        f"{_get_slot_name(TRANSFER, argument)} AS {name}"
        for argument, name in argument_aliases
    ]
    return _with_decoded_values(logs, (TRANSFER,)).selectExpr(
        *_ENVELOPE_EXPRS, *value_exprs
    )


def _with_decoded_values(
    logs: DataFrame, events: tuple[EventDefinition, ...], keep_rejected: bool = False
) -> DataFrame:
    validated_logs = validate_logs(logs, events)
    is_valid = isnull("reason")
    if not keep_rejected:
        return validated_logs.filter(is_valid).withColumns(_decode_slots(events))
    # Set the event type of invalid logs to null so that they are not decoded.
    typed_logs = validated_logs.withColumn(
        "event_type", when(is_valid, col("event_type"))
    )
    return typed_logs.withColumns(
        {"rejected": when(~is_valid, struct(*RAW_COLUMNS))} | _decode_slots(events)
    )


@cache
def _build_validation_columns(
    events: tuple[EventDefinition, ...],
) -> tuple[Column, Column]:
    """Build a generator for the first topic's event type and layout, and a rejection reason column."""
    layout_entries = ", ".join(
        f"""'{event.signature}', struct('{event.name}' AS event_type,
            {1 + len(event.topic_arguments)} AS _topic_count,
            {WORD_DIGITS * len(event.data_arguments)} AS _data_digits)"""
        for event in events
    )
    layout = expr(
        f"inline(array(try_element_at(map({layout_entries}), lower(get(topics, 0)))))"
    )
    topic_count = array_size("topics")
    has_valid_topics = topic_count == col("_topic_count")
    for index in range(1, 1 + max(len(event.topic_arguments) for event in events)):
        has_valid_topics &= (topic_count <= index) | is_word(get("topics", index))
    has_valid_transaction = is_word(col("transaction_hash")) & isnotnull(
        "transaction_index"
    )
    reason = (
        when(isnull("event_type"), "unknown_event")
        .when(~has_valid_topics, "bad_topics")
        .when(~is_hex(col("data"), col("_data_digits")), "bad_data")
        .when(~has_valid_transaction, "bad_transaction")
    )
    return layout, reason.alias("reason")


@cache
def _decode_slots(events: tuple[EventDefinition, ...]) -> dict[str, Column]:
    """Build one decode expression per slot, shared by events with the same argument type there."""
    arguments_by_slot: dict[str, list[tuple[EventDefinition, EventArgument]]] = {}
    for event in events:
        for argument in event.arguments:
            arguments_by_slot.setdefault(_get_slot_name(event, argument), []).append(
                (event, argument)
            )
    return {
        slot: when(
            col("event_type").isin([event.name for event, _ in usages]),
            _get_argument_value(*usages[0]),
        )
        for slot, usages in arguments_by_slot.items()
    }


def _get_slot_name(event: EventDefinition, argument: EventArgument) -> str:
    if argument.indexed:
        return f"_topic{event.topic_arguments.index(argument)}_{argument.kind.value}"
    return f"_data{event.data_arguments.index(argument)}_{argument.kind.value}"


def _get_argument_value(event: EventDefinition, argument: EventArgument) -> Column:
    """Decode the argument as a string. The log must have passed ``validate_logs``."""
    if argument.indexed:
        text = get("topics", 1 + event.topic_arguments.index(argument))
        start = 3
    else:
        text = col("data")
        start = 3 + WORD_DIGITS * event.data_arguments.index(argument)
    word = substring(text, start, WORD_DIGITS)
    if argument.kind is ArgumentType.ADDRESS:
        return extract_address_from_word(word)
    if argument.kind is ArgumentType.AMOUNT:
        return word_to_digits(word)
    return concat(lit("0x"), lower(word))


@cache
def _build_args_json(events: tuple[EventDefinition, ...]) -> Column:
    return coalesce(
        *(
            when(col("event_type") == event.name, _build_event_json(event))
            for event in events
        )
    )


def _build_event_json(event: EventDefinition) -> Column:
    """Build the JSON manually, because ``to_json`` can only write a 78-digit amount as a string."""
    parts, pending_text = [], "{"
    for index, argument in enumerate(event.arguments):
        quote = "" if argument.kind is ArgumentType.AMOUNT else '"'
        comma = "," if index else ""
        parts += [
            lit(f'{pending_text}{comma}"{argument.name}":{quote}'),
            _get_slot_name(event, argument),
        ]
        pending_text = quote
    return concat(*parts, lit(pending_text + "}"))
