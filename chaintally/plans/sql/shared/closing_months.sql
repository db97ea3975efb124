SELECT date_trunc('month', day)::DATE AS month, max(closing_block) AS closing_block
FROM closing_days GROUP BY ALL
