WITH closing AS (
    SELECT delegate_address, month, arg_max(power, place) AS votes
    FROM closing_months JOIN power_changes ON block_number <= closing_block GROUP BY ALL
)
SELECT delegate_address, month, votes::VARCHAR AS voting_power,
       (votes - lag(votes, 1, 0) OVER (PARTITION BY delegate_address ORDER BY month))::VARCHAR
           AS power_change
FROM closing
