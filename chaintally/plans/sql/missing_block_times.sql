SELECT block_number, count(*) - count(e.block_timestamp) AS untimed_events,
       count(*) AS stored_events, h.block_timestamp,
       if(h.block_timestamp IS NULL, 'no_header', NULL) AS error
FROM chain_events e LEFT JOIN block_headers h USING (block_number)
GROUP BY ALL HAVING untimed_events > 0
