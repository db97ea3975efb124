SELECT id, sender AS from_address, receiver AS to_address, value::VARCHAR AS value, block_number,
       log_index, block_timestamp
FROM transfers
