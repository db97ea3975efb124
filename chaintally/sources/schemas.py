"""Explicit schemas for all input tables. Schemas are never inferred from files."""

RAW_LOGS = """
    address string, topics array<string>, data string, block_number bigint, block_hash string,
    transaction_hash string, transaction_index int, log_index int
"""
EVENTS = """
    id bigint, event_type string, args string, log_index int, transaction_index int,
    transaction_hash string, address string, block_hash string, block_number bigint,
    block_timestamp bigint, created_at timestamp
"""
DECODED_LOGS = """
    arrival_id bigint, batch_id bigint, event_name string, args string, log_index int,
    transaction_index int, transaction_hash binary, address string, block_hash binary,
    block_number bigint
"""
BLOCK_HEADERS = "block_number bigint, block_timestamp bigint, block_hash string"
ACCOUNT_PROBES = "probe_id bigint, address string, block_number bigint"
ACCOUNT_LABELS = "address string, category string"
TOKEN_CONTRACTS = "contract string, symbol string, decimals int, start_block bigint"
VOTE_SNAPSHOTS = "snapshot_id bigint, block_number bigint"
RANGE_REQUESTS = """
    request_id bigint, event_type string, contract string, from_block bigint, to_block bigint
"""
PAYLOAD_SEARCHES = """
    search_id bigint, has_keys array<string>,
    has_pairs array<struct<arg_name: string, arg_value: string>>
"""
NODE_FAULTS = """
    fault_id bigint, request string, contract string, event_type string, from_block bigint,
    to_block bigint, error string
"""

BY_TABLE = {
    "raw_logs": RAW_LOGS,
    "chain_events": EVENTS,
    "decoded_logs": DECODED_LOGS,
    "block_headers": BLOCK_HEADERS,
    "account_probes": ACCOUNT_PROBES,
    "account_labels": ACCOUNT_LABELS,
    "token_contracts": TOKEN_CONTRACTS,
    "vote_snapshots": VOTE_SNAPSHOTS,
    "range_requests": RANGE_REQUESTS,
    "payload_searches": PAYLOAD_SEARCHES,
    "node_faults": NODE_FAULTS,
}
