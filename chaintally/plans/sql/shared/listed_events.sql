-- One core event per listed token and key, from the token's start block on.
SELECT l.*, block_timestamp,
       row_number() OVER (ORDER BY block_number, log_index, l.block_hash) AS id
FROM log_events l JOIN token_contracts USING (contract) LEFT JOIN block_headers USING (block_number)
WHERE is_core AND block_number >= start_block
QUALIFY 1 = row_number() OVER (
    PARTITION BY contract, event_type, transaction_hash, log_index
    ORDER BY block_number, l.block_hash)
