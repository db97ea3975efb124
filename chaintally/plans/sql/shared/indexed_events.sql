SELECT * FROM listed_events WHERE block_number <= (SELECT max(block_number) FROM block_headers)
