SELECT event_type, count(id) AS stored_events,
       coalesce(max(block_number) + 1, 13533418) AS next_block,
       greatest((SELECT max(block_number) FROM block_headers) - next_block + 1, 0) AS blocks_to_scan
FROM event_definitions LEFT JOIN chain_events USING (event_type)
WHERE is_core GROUP BY event_type
