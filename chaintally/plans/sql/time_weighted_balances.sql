WITH stretches AS (
    SELECT address, balance, high - low + 1 AS length,
           least(next_block, high + 1) - greatest(block_number, low) AS blocks
    FROM balance_history,
         (SELECT min(block_number) AS low, max(block_number) AS high FROM vote_snapshots)
)
SELECT address, sum(blocks)::BIGINT AS blocks_held,
       sum(balance * blocks)::VARCHAR AS balance_blocks,
       (sum(balance * blocks) // length)::VARCHAR AS average_balance
FROM stretches WHERE balance > 0 AND blocks > 0 AND length > 0 AND address <> $zero_address
GROUP BY address, length
