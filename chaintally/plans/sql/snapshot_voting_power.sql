SELECT snapshot_id, delegate_address, votes::VARCHAR AS voting_power,
       row_number() OVER (PARTITION BY snapshot_id ORDER BY votes DESC, delegate_address)
           AS power_rank,
       votes / sum(votes) OVER (PARTITION BY snapshot_id) AS share
FROM snapshot_powers
