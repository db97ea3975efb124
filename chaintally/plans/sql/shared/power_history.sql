SELECT * FROM power_changes
QUALIFY id = max(id) OVER (PARTITION BY delegate_address, block_number, log_index)
