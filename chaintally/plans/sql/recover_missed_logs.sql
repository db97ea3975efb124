SELECT event_type, transaction_hash, log_index, block_number, block_hash
FROM unstored_logs WHERE block_number <= height
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_type, transaction_hash, log_index ORDER BY block_number, block_hash)
