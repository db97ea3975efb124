SELECT event_type, '0x' || regexp_replace(lower(transaction_hash), '^0x', '') AS transaction_hash,
       log_index
FROM chain_events
