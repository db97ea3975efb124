SELECT address, current_balance, latest_block_number, holder_rank, delegate, voting_power,
       coalesce(delegators, 0) AS delegators
FROM (SELECT DISTINCT lower(address) AS address FROM account_probes)
LEFT JOIN account_overview USING (address) LEFT JOIN backing ON delegate_address = address
WHERE regexp_full_match(address, '0x[0-9a-f]{40}')
