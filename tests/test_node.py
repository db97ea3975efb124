"""Tests for fetching logs from a node, using a fake transport that runs in the calling task."""

import io
import json
import sys
import tracemalloc

import pytest
from pyspark import cloudpickle

from chaintally.abi import TRANSFER
from chaintally.ingest.decode import RAW_COLUMNS
from chaintally.ingest.indexer import index_token
from chaintally.plans.defaults import STORED_TOKEN
from chaintally.sources import node
from chaintally.sources.logs import Token, token_ranges
from tests.small_ledger import ENTRIES, assert_views
from tests.support import log_row, to_rpc_log, sort_records, rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = Token(STORED_TOKEN, 100)
LOGS = [log_row(*entry) for entry in ENTRIES]
CHUNK = dict(
    contract=STORED_TOKEN, signature=TRANSFER.signature, chunk_start=7, chunk_end=7
)


class FlakyNode:
    """Fake node that simulates first-attempt timeouts, response size limits and missing blocks."""

    def __init__(self, lost_transfers=(), lost_headers=()):
        self.logs = [to_rpc_log(log) for log in LOGS]
        self.lost_transfers = lost_transfers
        self.lost_headers = lost_headers
        self.seen = []

    def __call__(self, method, params):
        if params not in self.seen:
            self.seen.append(params)
            raise TimeoutError
        if method == "eth_blockNumber":
            return hex(104)
        if method == "eth_getBlockByNumber":
            block = int(params[0], 16)
            return (
                None if block in self.lost_headers else {"timestamp": hex(12 * block)}
            )
        blocks = range(
            int(params[0]["fromBlock"], 16), int(params[0]["toBlock"], 16) + 1
        )
        [topic] = params[0]["topics"]
        if topic == self.logs[0]["topics"][0] and set(blocks) & set(
            self.lost_transfers
        ):
            raise node.NodeError("pruned")
        matching_logs = [
            x
            for x in self.logs
            if x["topics"][0] == topic and int(x["blockNumber"], 16) in blocks
        ]
        if len(matching_logs) > 3:
            raise node.TooManyLogs
        return matching_logs


def make_node_source(spark, **faults) -> node.NodeSource:
    client = node.NodeClient(FlakyNode(**faults), first_pause_seconds=0)
    return node.NodeSource(spark, client, connections=3, chunk_blocks=2)


def test_retried_and_split_requests_return_each_log_once(spark):
    logs_df = (
        make_node_source(spark).logs(token_ranges([TOKEN], 104)).select(*RAW_COLUMNS)
    )
    assert rows(logs_df) == sort_records(
        tuple(log[name] for name in RAW_COLUMNS) for log in LOGS
    )


def test_failed_requests_are_returned_as_error_rows(spark):
    faulty_source = make_node_source(spark, lost_transfers=[103], lost_headers=[104])
    result_df = node.fetch_token_logs(faulty_source, [TOKEN])
    columns = ("kind", "event_type", "from_block", "to_block", "block_number", "error")
    assert rows(result_df.filter("kind != 'log'").select(*columns)) == [
        ("failed_block", None, None, None, 104, "no_header"),
        ("failed_logs", TRANSFER.name, 102, 103, None, "pruned"),
    ]
    assert (
        result_df.filter("block_timestamp = 12 * block_number").count() == len(LOGS) - 4
    )


def test_indexing_aborts_on_failed_request(spark, store):
    with pytest.raises(node.NodeError, match="blocks 100 to 101"):
        index_token(
            TOKEN.contract, 100, make_node_source(spark, lost_transfers=[100]), store
        )
    assert store.snapshot().version == 0
    index_token(TOKEN.contract, 100, make_node_source(spark), store)
    assert_views(store.snapshot())


def test_large_response_is_not_fully_buffered_in_memory():
    count, data = 40_000, "0x" + "0" * 1_000
    client = node.NodeClient(
        lambda *_: ({"logIndex": n, "data": data} for n in range(count))
    )
    tracemalloc.start()
    try:
        seen = [
            json.loads(row["line"])["logIndex"]
            for batch in client.logs(CHUNK)
            for row in batch
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert seen == list(range(count))
    assert peak_bytes < count * len(data) / 3


def test_interrupted_response_is_retried_or_fails_without_partial_rows():
    def fetch_rows(*response_lengths: int) -> list[dict]:
        attempts = iter(response_lengths)

        def transport(method, params):
            length = next(attempts)
            yield from ({"logIndex": n} for n in range(length))
            if length != 2:
                raise node.NodeError("reset")

        client = node.NodeClient(transport, first_pause_seconds=0)
        return [row for batch in client.logs(CHUNK) for row in batch]

    assert fetch_rows(5, 2) == [
        {"line": '{"logIndex": 0}'},
        {"line": '{"logIndex": 1}'},
    ]
    assert fetch_rows(1, 1, 1) == [{"chunk_start": 7, "chunk_end": 7, "error": "reset"}]


def test_http_transport_returns_results_and_raises_rpc_errors(monkeypatch):
    responses = [
        {"result": "0x10"},
        {"error": {"code": -32005}},
        {"error": {"message": "busy"}},
    ]
    called_methods = []

    def fake_urlopen(request, timeout):
        called_methods.append(json.loads(request.data)["method"])
        return io.StringIO(json.dumps(responses[len(called_methods) - 1]))

    monkeypatch.setattr(node.urllib.request, "urlopen", fake_urlopen)
    transport = node.HttpTransport("http://node.invalid")
    assert transport("eth_blockNumber", []) == "0x10"
    with pytest.raises(node.TooManyLogs):
        transport("eth_getLogs", [{}])
    with pytest.raises(node.NodeError, match="busy"):
        transport("eth_getLogs", [{}])
    assert called_methods == ["eth_blockNumber", "eth_getLogs", "eth_getLogs"]
