SELECT account, section, block_number, log_index, counterparty, holder_rank, amount::VARCHAR AS amount
FROM (
    SELECT address AS account, 'balance' AS section, block_number, balance AS amount
    FROM balance_history
    UNION ALL BY NAME
    SELECT delegate_address AS account, 'power' AS section, block_number, log_index, power AS amount
    FROM power_history
    UNION ALL BY NAME
    SELECT address AS account, 'rank' AS section, holder_rank, balance AS amount FROM top_holders
    UNION ALL BY NAME
    SELECT unnest([delegator, delegate]) AS account, unnest(['delegate', 'delegator']) AS section,
           unnest([delegate, delegator]) AS counterparty, balance AS amount
    FROM delegations
)
WHERE account IN (SELECT lower(address) FROM account_probes)
