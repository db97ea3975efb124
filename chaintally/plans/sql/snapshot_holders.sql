SELECT snapshot_id, address, balance::VARCHAR AS balance, arg_max(delegate, place) AS delegate
FROM snapshot_balances s
LEFT JOIN delegation_changes d ON delegator = address AND d.block_number <= s.block_number
WHERE s.balance > 0 AND address <> $zero_address GROUP BY ALL
