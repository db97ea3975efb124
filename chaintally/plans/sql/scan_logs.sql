SELECT contract, event_type, block_number, block_hash, log_index, transaction_hash, topics, data
FROM raw_logs JOIN token_contracts ON contract = lower(address)
JOIN event_definitions ON signature = lower(topics[1])
WHERE is_core AND block_number BETWEEN start_block AND (SELECT max(block_number) FROM block_headers)
