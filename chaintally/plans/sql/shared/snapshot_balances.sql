SELECT snapshot_id, s.block_number, address, sum(change) AS balance
FROM vote_snapshots s JOIN entries e ON e.block_number <= s.block_number GROUP BY ALL
