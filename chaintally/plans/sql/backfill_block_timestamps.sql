WITH updated AS (
    SELECT id, e.block_number, e.block_timestamp AS earlier,
           coalesce(h.block_timestamp, e.block_timestamp) AS block_timestamp
    FROM chain_events e LEFT JOIN (
        SELECT * FROM block_headers
        WHERE block_number IN (SELECT block_number FROM chain_events WHERE block_timestamp IS NULL)
    ) h USING (block_number)
)
SELECT id, block_number, block_timestamp,
       CASE WHEN block_timestamp IS NULL THEN 'failed' WHEN earlier IS NULL THEN 'filled'
            WHEN earlier = block_timestamp THEN 'unchanged' ELSE 'overwritten' END AS outcome
FROM updated
