"""Helpers for building test DataFrames and comparing results."""

import hashlib
import json
import os
import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chaintally.abi import EventDefinition, ArgumentType
from chaintally.operators.small import literal_table
from chaintally.plans import statements
from chaintally.plans.defaults import STORED_TOKEN
from chaintally.sources import schemas


def address(number: int) -> str:
    return f"0x{number:040x}"


def word(*seed) -> str:
    return "0x" + hashlib.sha256(repr(seed).encode()).hexdigest()


def header(block: int) -> dict:
    return {
        "block_number": block,
        "block_timestamp": 12 * block,
        "block_hash": word(block),
    }


def _log_position_fields(block: int, log_idx: int) -> dict:
    return {
        "address": STORED_TOKEN,
        "block_number": block,
        "block_hash": word(block),
        "transaction_hash": word(block, log_idx // 3),
        "transaction_index": log_idx // 3,
        "log_index": log_idx,
    }


def event_row(
    block: int, log_idx: int, event: EventDefinition, *values, **overrides
) -> dict:
    """Build an event table row with optional column overrides."""
    args = json.dumps(
        {argument.name: value for argument, value in zip(event.arguments, values)}
    )
    metadata = {"id": block * 1000 + log_idx, "block_timestamp": 12 * block}
    return (
        _log_position_fields(block, log_idx)
        | metadata
        | {"event_type": event.name, "args": args}
        | overrides
    )


def log_row(
    block: int, log_idx: int, event: EventDefinition, *values, **overrides
) -> dict:
    """Build the ABI-encoded raw log that a node would return for an event."""
    topics, data = [event.signature], "0x"
    for argument, value in zip(event.arguments, values):
        digits = (
            f"{value if argument.kind is ArgumentType.AMOUNT else int(value, 16):064x}"
        )
        if argument.indexed:
            topics.append("0x" + digits)
        else:
            data += digits
    return (
        _log_position_fields(block, log_idx)
        | {"topics": topics, "data": data}
        | overrides
    )


def to_rpc_log(log: Mapping) -> dict:
    """Convert a raw log to JSON-RPC format, with camelCase keys and hex-encoded integers."""
    return {
        re.sub("_(.)", lambda match: match[1].upper(), name): (
            hex(v) if isinstance(v, int) else v
        )
        for name, v in log.items()
    }


def table(spark: SparkSession, schema: str, records: Iterable[Mapping]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return literal_table(
        spark,
        [[record.get(column) for column in columns] for record in records],
        schema,
    )


def create_events_df(spark: SparkSession, entries: Iterable[Sequence]) -> DataFrame:
    return table(spark, schemas.EVENTS, [event_row(*entry) for entry in entries])


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted by their non-float values."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_records(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> str:
        non_floats = [value for value in record if not isinstance(value, float)]
        return repr(
            [v.timestamp() if isinstance(v, datetime) else v for v in non_floats]
        )

    return sorted(records, key=sort_key)


def run_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a complete SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for name in schemas.BY_TABLE:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{os.path.join(data_dir, name)}.parquet'"
        )
    return pa.table(connection.sql(sql))


def fetch_duckdb_rows(data_dir: str, query: str) -> list[tuple]:
    """Return the sorted rows of a DuckDB query, which may reference the shared SQL relations."""
    return rows(run_duckdb(data_dir, statements.render_query(query)))


def assert_rows_equal(actual_df: DataFrame, expected: pa.Table) -> None:
    assert actual_df.columns == expected.column_names
    actual_rows = rows(actual_df)
    expected_rows = rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        approx_row = [
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in expected_row
        ]
        assert list(actual_row) == approx_row


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
