SELECT t.id AS transfer_id, d.id AS delegation_id, delegator, delegate, value::VARCHAR AS amount,
       d.block_timestamp - t.block_timestamp AS seconds_apart
FROM transfers t JOIN delegation_changes d ON delegator = receiver
WHERE value > 0 AND seconds_apart BETWEEN 0 AND 86400
