SELECT delegate AS delegate_address,
       row_number() OVER (PARTITION BY delegate ORDER BY d.balance DESC, delegator) AS backer_rank,
       delegator, d.balance::VARCHAR AS balance,
       d.balance / sum(d.balance) OVER (PARTITION BY delegate) AS share
FROM delegations d WHERE d.balance > 0 AND delegate <> $zero_address QUALIFY backer_rank <= 10
