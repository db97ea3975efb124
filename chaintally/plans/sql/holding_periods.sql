WITH numbered AS (
    SELECT *,
           count(*) FILTER (balance <= 0) OVER (PARTITION BY address ORDER BY block_number) AS gaps
    FROM balance_history WHERE address <> $zero_address
)
SELECT address, min(block_number) AS start_block,
       arg_max_null(next_block, block_number) AS end_block, max(balance)::VARCHAR AS peak_balance,
       first(block_number ORDER BY balance DESC, block_number) AS peak_block
FROM numbered WHERE balance > 0 GROUP BY address, gaps
