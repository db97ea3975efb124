WITH earlier AS (
    SELECT delegate_address, arg_max(power, place) AS earlier_power FROM power_changes
    WHERE block_number <= (SELECT max(block_number) - 216000 FROM chain_events) GROUP BY ALL
)
SELECT delegate_address, row_number() OVER (ORDER BY power DESC, delegate_address) AS power_rank,
       power::VARCHAR AS voting_power, power / sum(power) OVER () AS share,
       coalesce(delegators, 0) AS delegators, coalesce(funded, 0) AS funded_delegators,
       (power - coalesce(earlier_power, 0))::VARCHAR AS power_change
FROM powers LEFT JOIN backing USING (delegate_address) LEFT JOIN earlier USING (delegate_address)
WHERE power > 0
