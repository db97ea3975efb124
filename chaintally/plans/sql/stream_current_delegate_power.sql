SELECT delegate_address, power::VARCHAR AS voting_power, block_number, block_timestamp, log_index
FROM powers
