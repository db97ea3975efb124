SELECT d.*, coalesce(balance, 0) AS balance
FROM delegation_changes d LEFT JOIN balances ON address = delegator
QUALIFY place = max(place) OVER (PARTITION BY delegator)
