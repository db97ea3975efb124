WITH around AS (
    SELECT snapshot_id, delegate_address,
           coalesce(arg_max(power, place) FILTER (s.block_number - p.block_number >= 50400), 0)
               AS a,
           coalesce(arg_max(power, place) FILTER (s.block_number >= p.block_number), 0) AS b,
           arg_max(power, place) AS c
    FROM vote_snapshots s JOIN power_changes p ON p.block_number <= s.block_number + 50400
    GROUP BY ALL
)
SELECT snapshot_id, delegate_address, a::VARCHAR AS power_before, b::VARCHAR AS voting_power,
       c::VARCHAR AS power_after
FROM around WHERE b > 2 * a AND b > 2 * c
