SELECT e.block_number,
       a.block_timestamp + (b.block_timestamp - a.block_timestamp)
           * (e.block_number - a.block_number) // (b.block_number - a.block_number)
           AS estimated_timestamp,
       a.block_timestamp AS earliest_timestamp, b.block_timestamp AS latest_timestamp
FROM (SELECT DISTINCT block_number FROM chain_events
      WHERE block_timestamp IS NULL
        AND block_number NOT IN (SELECT block_number FROM block_headers)) e
ASOF LEFT JOIN block_headers a ON e.block_number > a.block_number
ASOF LEFT JOIN block_headers b ON e.block_number < b.block_number
