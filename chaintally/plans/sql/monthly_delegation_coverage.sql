WITH held AS (
    SELECT month, closing_block, address, sum(change) AS balance
    FROM closing_months JOIN entries ON block_number <= closing_block
    WHERE address <> $zero_address GROUP BY ALL HAVING balance > 0
), chosen AS (
    SELECT month, address, balance,
           nullif(arg_max(delegate, place), $zero_address) AS choice
    FROM held LEFT JOIN delegation_changes ON delegator = address AND block_number <= closing_block
    GROUP BY ALL
)
SELECT month,
       CASE WHEN choice IS NULL THEN 'undelegated' WHEN choice = address THEN 'self'
            ELSE 'delegated' END AS standing,
       count(*) AS holders, sum(balance)::VARCHAR AS held_balance,
       sum(balance) / sum(sum(balance)) OVER (PARTITION BY month) AS share
FROM chosen GROUP BY month, standing
