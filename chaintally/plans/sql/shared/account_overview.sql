SELECT address, balance::VARCHAR AS current_balance, block_number AS latest_block_number,
       coalesce(blocks, 0) AS history_rows, holder_rank, delegate, delegated_timestamp,
       power::VARCHAR AS voting_power
FROM balances
LEFT JOIN (SELECT address, count(*) AS blocks FROM balance_history GROUP BY ALL) USING (address)
LEFT JOIN (SELECT address, holder_rank FROM top_holders) USING (address)
FULL JOIN (SELECT delegator AS address, delegate, block_timestamp AS delegated_timestamp
           FROM delegations) USING (address)
FULL JOIN (SELECT delegate_address AS address, power FROM powers) USING (address)
