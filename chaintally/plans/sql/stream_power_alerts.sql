SELECT DISTINCT transaction_key AS transaction_hash, log_index, delegate_address,
       p.previous_power::VARCHAR AS previous_power, power::VARCHAR AS voting_power
FROM power_changes p
WHERE abs(power - p.previous_power) >= 1000000000000000000000
  AND 2 * abs(power - p.previous_power) >= p.previous_power
