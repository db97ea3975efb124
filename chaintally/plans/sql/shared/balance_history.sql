SELECT address, block_number, sum(change) AS change,
       sum(sum(change)) OVER (PARTITION BY address ORDER BY block_number) AS balance,
       lead(block_number) OVER (PARTITION BY address ORDER BY block_number) AS next_block
FROM entries GROUP BY address, block_number
