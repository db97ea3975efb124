SELECT address, min(h.block_number) AS first_negative_block, count(*) AS negative_blocks,
       min(h.balance)::VARCHAR AS lowest_balance, min(b.balance)::VARCHAR AS current_balance
FROM balance_history h JOIN balances b USING (address)
WHERE h.balance < 0 AND address <> $zero_address GROUP BY address
