SELECT id AS event_id, side, address, counterparty, block_number, change::VARCHAR AS amount,
       (sum(change) OVER (PARTITION BY address ORDER BY place, side DESC))::VARCHAR AS balance_after
FROM entries
