SELECT t.*, make_timestamp(1000000 * coalesce(t.block_timestamp, h.block_timestamp))::DATE AS day
FROM transfers t LEFT JOIN block_headers h USING (block_number)
WHERE day IS NOT NULL
