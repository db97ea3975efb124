-- The stored token's core logs whose key is not stored, with their type's highest stored block.
SELECT l.*, start_block,
       (SELECT max(block_number) FROM chain_events e WHERE e.event_type = l.event_type) AS height
FROM log_events l JOIN token_contracts USING (contract)
ANTI JOIN stored_keys USING (event_type, transaction_hash, log_index)
WHERE is_core AND contract = '0x351e714cfb003334a76a7ef86f7a48e7aa0f17c1'
