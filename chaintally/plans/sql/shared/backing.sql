SELECT delegate AS delegate_address, count(*) AS delegators,
       count(*) FILTER (balance > 0) AS funded, sum(balance) AS delegated
FROM delegations GROUP BY delegate
