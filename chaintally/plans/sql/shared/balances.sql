SELECT address, max(block_number) AS block_number, sum(change) AS balance
FROM entries GROUP BY address
