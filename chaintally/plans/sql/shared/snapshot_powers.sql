SELECT snapshot_id, delegate_address, arg_max(power, place) AS votes
FROM vote_snapshots s JOIN power_changes p ON p.block_number <= s.block_number
GROUP BY ALL HAVING votes > 0
