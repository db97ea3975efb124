SELECT delegate_address, power::VARCHAR AS voting_power, block_number, block_timestamp, log_index,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS last_refreshed
FROM powers
