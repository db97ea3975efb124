"""Fetch logs and block timestamps from a JSON-RPC node, distributing requests across executors."""

import json
import sys
import tempfile
import time
import urllib.request
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import IO, Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chaintally.operators.keyed import union_by_name
from chaintally.operators.staging import stage
from chaintally.sources.json_logs import parse_json_logs
from chaintally.sources.logs import (
    CHUNK_BLOCKS,
    LogRange,
    Token,
    chunk_table,
    token_ranges,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes a JSON-RPC method and its parameters, and returns the result or raises. Logs may be returned
# as any iterable, so that a transport can stream a large response.
Transport = Callable[[str, list], Any]

_LIMIT_EXCEEDED = -32005
_ROWS_PER_BATCH = 1_000
_RESPONSE_BYTES_IN_MEMORY = 4 << 20


class NodeError(RuntimeError):
    """A request to the node failed."""


class TooManyLogs(NodeError):
    """The node rejected a block range because it contains too many logs."""


@dataclass(frozen=True)
class HttpTransport:
    """JSON-RPC over HTTP."""

    url: str
    timeout_seconds: float = 60

    def __call__(self, method: str, params: list) -> Any:
        body = json.dumps(
            {"jsonrpc": "2.0", "id": 1, "method": method, "params": params}
        )
        request = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            payload = json.load(response)
        if error := payload.get("error"):
            error_class = (
                TooManyLogs if error.get("code") == _LIMIT_EXCEEDED else NodeError
            )
            raise error_class(error.get("message"))
        return payload["result"]


@dataclass(frozen=True)
class NodeClient:
    """Executes individual requests within a task. Failed fetches yield a row with an ``error``."""

    transport: Transport
    attempts: int = 3
    first_pause_seconds: float = 0.5

    def call(
        self, method: str, params: list, handler: Callable = lambda result: result
    ) -> Any:
        """Call ``method`` and apply ``handler``, retrying with backoff if either step fails."""
        for attempt in range(self.attempts - 1):
            try:
                return handler(self.transport(method, params))
            except TooManyLogs:
                raise
            except Exception:
                time.sleep(self.first_pause_seconds * 2**attempt)
        return handler(self.transport(method, params))

    def logs(self, chunk: dict) -> Iterator[list[dict]]:
        """Yield a chunk's logs in bounded batches, bisecting ranges that exceed the node's limit.

        Each response is fully buffered before it is yielded. Large ones spill to a temporary file.
        """
        start = chunk["chunk_start"]
        end = chunk["chunk_end"]
        log_filter = {
            "address": chunk["contract"],
            "topics": [chunk["signature"]],
            "fromBlock": hex(start),
            "toBlock": hex(end),
        }
        with tempfile.SpooledTemporaryFile(_RESPONSE_BYTES_IN_MEMORY) as buffer:
            try:
                self.call("eth_getLogs", [log_filter], partial(_write_lines, buffer))
            except Exception as exc:
                if isinstance(exc, TooManyLogs) and start < end:
                    middle = (start + end) // 2
                    yield from self.logs(chunk | {"chunk_end": middle})
                    yield from self.logs(chunk | {"chunk_start": middle + 1})
                else:
                    yield [
                        {
                            "chunk_start": start,
                            "chunk_end": end,
                            "error": _error_message(exc),
                        }
                    ]
            else:
                for lines in batched(buffer, _ROWS_PER_BATCH):
                    yield [{"line": line.decode().rstrip()} for line in lines]

    def block_time(self, block: dict) -> Iterator[list[dict]]:
        try:
            header = self.call(
                "eth_getBlockByNumber", [hex(block["block_number"]), False]
            )
            if header is None:
                yield [{"error": "no_header"}]
            else:
                yield [{"block_timestamp": int(header["timestamp"], 16)}]
        except Exception as exc:
            yield [{"error": _error_message(exc)}]


def _write_lines(file: IO[bytes], logs: Iterable[dict]) -> None:
    """Write one JSON line per log to ``file``, overwriting any earlier attempt, then rewind it."""
    file.seek(0)
    file.truncate()
    for log in logs:
        file.write(f"{json.dumps(log)}\n".encode())
    file.seek(0)


def _error_message(exc: Exception) -> str:
    """Return the message of a ``NodeError``, or the ``repr`` of any other exception."""
    return str(exc) if isinstance(exc, NodeError) else repr(exc)


@dataclass(frozen=True)
class NodeSource:
    """A log source backed by a node. ``connections`` limits the number of concurrent requests."""

    spark: SparkSession
    client: NodeClient
    connections: int = 16
    chunk_blocks: int = CHUNK_BLOCKS

    def head(self) -> int:
        return int(self.client.call("eth_blockNumber", []), 16)

    def fetch(self, ranges: Sequence[LogRange]) -> DataFrame:
        """Return one row per fetched log, with a ``reason`` if it is corrupt, and one row with an
        ``error`` per failed request.
        """
        chunks = chunk_table(self.spark, ranges, self.chunk_blocks)
        responses = self._ask(chunks, self.client.logs, "line string, error string")
        return parse_json_logs(responses).drop("signature", "line")

    def logs(self, ranges: Sequence[LogRange]) -> DataFrame:
        """Fetch the logs. Raise if any request failed, as the next run would skip the gap."""
        fetched = self.fetch(ranges).withColumn("error", coalesce("error", "reason"))
        if failed := fetched.where("error IS NOT NULL").first():
            blocks = f"blocks {failed.chunk_start} to {failed.chunk_end}"
            raise NodeError(
                f"{failed.event_type} of {failed.contract}, {blocks}: {failed.error}"
            )
        return fetched.drop("chunk_start", "chunk_end", "error", "reason")

    def block_times(self, blocks: DataFrame) -> DataFrame:
        return self._ask(
            blocks, self.client.block_time, "block_timestamp bigint, error string"
        )

    def _ask(
        self,
        requests: DataFrame,
        fetch_fn: Callable[[dict], Iterator[list[dict]]],
        result_ddl: str,
    ) -> DataFrame:
        """Run each request and add its result columns, staging the output to avoid refetching."""
        schema = StructType(
            [*requests.schema, *StructType.fromDDL(result_ddl)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                result_rows = (
                    request | row
                    for request in batch.to_pylist()
                    for rows in fetch_fn(request)
                    for row in rows
                )
                for rows in batched(result_rows, _ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

        # Each task sends requests in ascending order, which is most efficient for node storage.
        sorted_requests = requests.repartition(self.connections).sortWithinPartitions(
            *requests.columns
        )
        return stage(sorted_requests.mapInArrow(fetch_partition, schema)).frame


def fetch_token_logs(source: NodeSource, tokens: Sequence[Token]) -> DataFrame:
    """Return the tokens' core event logs up to the chain head, along with any failed requests.

    Failed fetches do not abort the job. Rows of ``kind`` ``log`` include the request's block range
    and the block timestamp, if available. ``failed_logs`` and ``failed_block`` rows include the
    node's ``error``.
    """
    fetched = source.fetch(token_ranges(tokens, source.head()))
    request_cols = (
        "contract",
        "event_type",
        "chunk_start AS from_block",
        "chunk_end AS to_block",
    )
    position_cols = (
        "block_number",
        "block_hash",
        "log_index",
        "transaction_hash",
        "transaction_index",
    )
    logs = fetched.where("error IS NULL").drop("error")
    timestamps = source.block_times(logs.select("block_number").dropna().distinct())
    return union_by_name(
        logs.join(timestamps, "block_number", "left").selectExpr(
            "'log' AS kind",
            *request_cols,
            *position_cols,
            "topics",
            "data",
            "block_timestamp",
        ),
        fetched.where("error IS NOT NULL").selectExpr(
            "'failed_logs' AS kind", *request_cols, "error"
        ),
        timestamps.where("error IS NOT NULL").selectExpr(
            "'failed_block' kind", "block_number", "error"
        ),
    )
