SELECT id, delegator, delegate, prior_delegate, block_number, log_index, block_timestamp
FROM delegation_changes
