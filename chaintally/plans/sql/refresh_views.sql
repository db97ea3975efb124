SELECT 'token_balances' AS view_name, address, block_number, NULL::INT AS log_index,
       balance::VARCHAR AS amount, row_number() OVER (ORDER BY address, block_number) AS ordinal,
       NULL::VARCHAR AS delegate, NULL::VARCHAR AS prior_delegate, NULL::BIGINT AS block_timestamp
FROM balance_history
UNION ALL
SELECT 'current_token_balances', address, block_number, NULL, balance::VARCHAR, NULL, NULL, NULL,
       NULL
FROM balances
UNION ALL
SELECT 'top_1000_holders', address, block_number, NULL, balance::VARCHAR, holder_rank, NULL, NULL,
       NULL
FROM top_holders
UNION ALL
SELECT 'delegate_power', delegate_address, block_number, log_index, power::VARCHAR, NULL, NULL,
       NULL, block_timestamp
FROM power_history
UNION ALL
SELECT 'current_delegate_power', delegate_address, block_number, log_index, power::VARCHAR, NULL,
       NULL, NULL, block_timestamp
FROM powers
UNION ALL
SELECT 'current_delegations', delegator, NULL, NULL, balance::VARCHAR, NULL, delegate,
       prior_delegate, block_timestamp
FROM delegations
