SELECT block_hash, log_index, block_number, contract, reason, copies
FROM checked_logs WHERE reason IS NOT NULL
