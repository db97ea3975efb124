SELECT request_id, address, count(*) FILTER (inside) AS active_blocks,
       coalesce(sum(change) FILTER (NOT inside), 0)::VARCHAR AS opening_balance,
       sum(change)::VARCHAR AS closing_balance,
       (min(balance) FILTER (inside))::VARCHAR AS lowest_balance,
       (max(balance) FILTER (inside))::VARCHAR AS highest_balance
FROM (SELECT *, coalesce(block_number >= from_block, true) AS inside
      FROM range_requests JOIN balance_history ON coalesce(block_number <= to_block, true))
GROUP BY ALL HAVING active_blocks > 0
