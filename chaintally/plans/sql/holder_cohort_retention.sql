WITH holding AS (
    SELECT address, month, sum(change) AS balance, min(month) OVER (PARTITION BY address) AS cohort
    FROM closing_months JOIN entries ON block_number <= closing_block
    WHERE address <> $zero_address GROUP BY address, month HAVING balance > 0
), grid AS (
    SELECT cohort, month, cohort_size
    FROM (SELECT cohort, count(DISTINCT address) AS cohort_size FROM holding GROUP BY cohort)
    JOIN closing_months ON month >= cohort
)
SELECT cohort, month, cohort_size, count(address) AS holders,
       coalesce(sum(balance), 0)::VARCHAR AS held_balance
FROM grid LEFT JOIN holding USING (cohort, month) GROUP BY ALL
