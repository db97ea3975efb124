SELECT block_hash, log_index, block_number, contract, transaction_hash, event_type, args
FROM log_events
