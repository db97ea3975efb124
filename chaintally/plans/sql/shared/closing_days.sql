SELECT make_timestamp(1000000 * block_timestamp)::DATE AS day, max(block_number) AS closing_block
FROM block_headers GROUP BY ALL
