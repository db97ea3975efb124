SELECT contract, event_type, transaction_hash, log_index, block_number, block_hash, block_timestamp,
       args
FROM listed_events
