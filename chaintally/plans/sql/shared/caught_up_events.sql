-- The event table after an incremental run.
WITH added AS (
    SELECT * FROM unstored_logs
    WHERE block_number BETWEEN coalesce(height + 1, start_block)
                           AND (SELECT max(block_number) FROM block_headers)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_type, transaction_hash, log_index ORDER BY block_number, block_hash)
), loaded AS (
    SELECT *, id AS stored_id FROM chain_events
    UNION ALL BY NAME
    SELECT *, (SELECT coalesce(max(id), 0) FROM chain_events)
              + row_number() OVER (ORDER BY block_number, log_index, block_hash) AS id
    FROM added
)
SELECT e.* REPLACE (coalesce(
    if(bool_or(e.block_timestamp IS NULL) OVER (PARTITION BY block_number),
       h.block_timestamp, NULL),
    e.block_timestamp) AS block_timestamp)
FROM loaded e LEFT JOIN block_headers h USING (block_number)
