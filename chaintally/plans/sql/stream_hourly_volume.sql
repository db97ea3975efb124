SELECT (floor(block_timestamp / 3600) * 3600)::BIGINT AS hour_start, count(*) AS transfers,
       sum(value)::VARCHAR AS volume, max(value)::VARCHAR AS largest_value,
       coalesce(sum(value) FILTER (sender = $zero_address), 0)::VARCHAR AS minted,
       coalesce(sum(value) FILTER (receiver = $zero_address), 0)::VARCHAR AS burned
FROM transfers WHERE block_timestamp IS NOT NULL GROUP BY ALL
