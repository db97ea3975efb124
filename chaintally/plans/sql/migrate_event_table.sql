SELECT event_type, transaction_key AS transaction_hash, log_index, id, args,
       lower(address) AS address, block_key AS block_hash, block_number, block_timestamp,
       created_at, count(*) OVER same_key AS copies
FROM checked_events WINDOW same_key AS (PARTITION BY event_type, transaction_key, log_index)
QUALIFY id = min(id) OVER same_key
