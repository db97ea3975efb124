SELECT contract, address, block_number,
       (sum(sum(change)) OVER (PARTITION BY contract, address ORDER BY block_number))::VARCHAR
           AS balance
FROM wide_entries GROUP BY contract, address, block_number
