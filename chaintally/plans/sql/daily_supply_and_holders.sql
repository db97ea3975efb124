WITH held AS (
    SELECT day, -sum(balance) FILTER (address = $zero_address) AS supply,
           count(*) FILTER (balance > 0 AND address <> $zero_address) AS accounts
    FROM closing_days JOIN balance_history
      ON block_number <= closing_block AND closing_block < coalesce(next_block, 1e18::BIGINT)
    GROUP BY day
), voting AS (
    SELECT day, count(*) FILTER (votes > 0) AS voters, sum(votes) AS votes
    FROM (SELECT day, arg_max(power, place) AS votes
          FROM closing_days JOIN power_changes ON block_number <= closing_block
          GROUP BY day, delegate_address)
    GROUP BY day
)
SELECT day, closing_block, coalesce(supply, 0)::VARCHAR AS total_supply,
       coalesce(accounts, 0) AS holders, coalesce(voters, 0) AS delegates,
       coalesce(votes, 0)::VARCHAR AS delegated_power
FROM closing_days LEFT JOIN held USING (day) LEFT JOIN voting USING (day)
