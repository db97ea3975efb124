"""Select contract logs by event type and block range, from an export or any other source."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, least, lit, sequence, when

from chaintally.abi import CORE_EVENTS, EventDefinition
from chaintally.operators.joins import broadcast_if_small
from chaintally.operators.small import collect_small, literal_table

CHUNK_BLOCKS = 100_000
NO_LOWER_BOUND = -(2**63)
NO_UPPER_BOUND = 2**63 - 1


@dataclass(frozen=True)
class Token:
    """A contract to index and its start block."""

    contract: str
    start_block: int


@dataclass(frozen=True)
class LogRange:
    """An inclusive block range of logs for one contract and event type."""

    contract: str
    event: EventDefinition
    from_block: int
    to_block: int


class LogSource(Protocol):
    """The interface through which the indexer reads chain data."""

    def head(self) -> int | None:
        """Return the latest block number, or None if there are no blocks."""

    def logs(self, ranges: Sequence[LogRange]) -> DataFrame:
        """Return all raw logs in the ranges. Must fail rather than return partial results."""

    def block_times(self, blocks: DataFrame) -> DataFrame:
        """Add ``block_timestamp`` to distinct blocks, or an ``error`` where the lookup fails."""


class ExportSource:
    """A log source backed by two exported tables: raw logs and block headers."""

    def __init__(self, raw_logs: DataFrame, headers: DataFrame):
        self._raw_logs = raw_logs
        self._headers = headers

    def head(self) -> int | None:
        return max_block_number(self._headers)

    def logs(self, ranges: Sequence[LogRange]) -> DataFrame:
        return select_logs(self._raw_logs, ranges)

    def block_times(self, blocks: DataFrame) -> DataFrame:
        return header_times(blocks, self._headers)


def max_block_number(df: DataFrame) -> int | None:
    """Return the maximum ``block_number``, or None if the DataFrame is empty."""
    return df.agg(F.max("block_number")).first()[0]


def header_times(blocks: DataFrame, headers: DataFrame) -> DataFrame:
    """Add each block's timestamp from its header, or the error ``no_header`` if it is missing."""
    joined = blocks.join(
        headers.select("block_number", "block_timestamp"), "block_number", "left"
    )
    return joined.withColumn("error", when(isnull("block_timestamp"), "no_header"))


def listed_tokens(token_contracts: DataFrame) -> list[Token]:
    """Collect the token list as ``Token`` objects, sorted by contract."""
    rows = collect_small(token_contracts.select("contract", "start_block"), "tokens")
    return [Token(*row) for row in sorted(rows)]


def token_ranges(
    tokens: Iterable[Token],
    head: int | None,
    events: Sequence[EventDefinition] = CORE_EVENTS,
) -> list[LogRange]:
    """Build one range per token and event type, from the token's start block through ``head``."""
    return [
        LogRange(token.contract.lower(), event, token.start_block, head)
        for token in tokens
        for event in events
        if head is not None and token.start_block <= head
    ]


def range_table(spark: SparkSession, ranges: Iterable[LogRange]) -> DataFrame:
    """Convert the ranges to a DataFrame that includes each event's name and signature."""
    return literal_table(
        spark,
        [
            (r.contract, r.event.name, r.event.signature, r.from_block, r.to_block)
            for r in ranges
        ],
        "contract string, event_type string, signature string, from_block bigint, to_block bigint",
    )


def chunk_table(
    spark: SparkSession, ranges: Iterable[LogRange], chunk_blocks: int
) -> DataFrame:
    """Split each range into chunks (``chunk_start`` to ``chunk_end``); the last may be smaller."""
    chunk_starts = explode(sequence("from_block", "to_block", lit(chunk_blocks)))
    return (
        range_table(spark, ranges)
        .withColumn("chunk_start", chunk_starts)
        .withColumn(
            "chunk_end", least(col("chunk_start") + (chunk_blocks - 1), "to_block")
        )
        .drop("from_block", "to_block")
    )


def select_logs(raw_logs: DataFrame, ranges: Sequence[LogRange]) -> DataFrame:
    """Filter logs to the ranges, adding each one's ``contract``, ``event_type`` and ``from_block``.

    Also supports streaming DataFrames. The overall block bounds are pushed down to the scan, so a
    run that resumes near the chain head skips the rest of the export.
    """
    min_block = min((log_range.from_block for log_range in ranges), default=0)
    max_block = max((log_range.to_block for log_range in ranges), default=-1)
    ranges_df = broadcast_if_small(
        range_table(raw_logs.sparkSession, ranges), len(ranges)
    )
    return (
        raw_logs.filter(col("block_number").between(min_block, max_block))
        .selectExpr(
            "*", "lower(address) AS contract", "lower(get(topics, 0)) AS signature"
        )
        .join(ranges_df, ["contract", "signature"])
        .filter("block_number BETWEEN from_block AND to_block")
        .drop("signature", "to_block")
    )
