SELECT prior_delegate AS from_delegate, delegate AS to_delegate, count(DISTINCT d.id) AS moves,
       count(DISTINCT delegator) AS delegators, coalesce(sum(change), 0)::VARCHAR AS moved_balance
FROM delegation_changes d LEFT JOIN entries e ON address = delegator AND e.place < d.place
WHERE prior_delegate <> delegate GROUP BY ALL
