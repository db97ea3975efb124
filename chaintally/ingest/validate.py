"""Validate logs already decoded by a node client against the event table's constraints."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lower, when

from chaintally.functions.evaluation import with_pushdown_barrier
from chaintally.functions.hex_text import bytes_to_hex
from chaintally.functions.json_text import is_one_object

# Maximum string length per event table column.
MAX_LENGTHS = {
    "event_type": 50,
    "address": 42,
    "transaction_hash": 66,
    "block_hash": 66,
}


class InvalidEventsError(ValueError):
    """Raised when a row fails validation during a strict load."""


class ValidationResult(NamedTuple):
    """Valid rows, and rejected rows with their rejection ``reason``."""

    valid: DataFrame
    rejected: DataFrame


def flag_invalid_events(decoded_logs: DataFrame) -> DataFrame:
    """Map decoded logs to the event schema and record each row's first failed check as ``reason``.

    A row is rejected if any column is null, a string exceeds its maximum length, or ``args`` is
    not exactly one JSON object. The contents of ``args`` are not validated.
    """
    events = decoded_logs.withColumnRenamed("event_name", "event_type").withColumns(
        {
            "transaction_hash": bytes_to_hex(col("transaction_hash")),
            "block_hash": bytes_to_hex(col("block_hash")),
            "address": lower("address"),
            "_address_as_given": col("address"),
        }
    )
    # Lowercasing can lengthen non-ASCII strings, so check the length of the original address.
    length_check_cols = {"address": "_address_as_given"}
    has_nulls = " OR ".join(f"{name} IS NULL" for name in events.columns)
    too_long = " OR ".join(
        f"length({length_check_cols.get(name, name)}) > {limit}"
        for name, limit in MAX_LENGTHS.items()
    )
    reason = (
        when(expr(has_nulls), "missing_field")
        .when(expr(too_long), "too_long")
        .when(~is_one_object(col("args")), "bad_json")
    )
    return events.withColumn("reason", with_pushdown_barrier(reason)).drop(
        "_address_as_given"
    )


def validate_events(decoded_logs: DataFrame, strict: bool = False) -> ValidationResult:
    """Split decoded logs into valid and rejected rows. If ``strict``, raise on any rejected row."""
    flagged = flag_invalid_events(decoded_logs)
    rejected_df = flagged.filter("reason IS NOT NULL")
    if strict and (invalid_row := rejected_df.select("arrival_id", "reason").first()):
        raise InvalidEventsError(
            f"Arrival {invalid_row.arrival_id} is invalid: {invalid_row.reason}"
        )
    return ValidationResult(
        flagged.filter("reason IS NULL").drop("reason"), rejected_df
    )
