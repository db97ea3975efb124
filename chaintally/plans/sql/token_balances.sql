SELECT address, block_number, balance::VARCHAR AS balance,
       row_number() OVER (ORDER BY address, block_number) AS unique_id
FROM balance_history
