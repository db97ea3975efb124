WITH ascending AS (
    SELECT balance, row_number() OVER (ORDER BY balance, address) AS i, count(*) OVER () AS n,
           sum(balance) OVER () AS total,
           sum(balance) OVER (ORDER BY balance DESC, address DESC) AS from_top
    FROM holders
)
SELECT n AS holders, total::VARCHAR AS total_balance,
       sum((2 * i - n - 1) * balance) / (n * total) AS gini,
       sum(balance) FILTER (i > n - 10) / total AS top_10_share,
       sum(balance) FILTER (i > n - 100) / total AS top_100_share,
       sum(balance) FILTER (i > n - 1000) / total AS top_1000_share,
       min(n - i + 1) FILTER (2 * from_top > total) AS majority_holders
FROM ascending GROUP BY n, total
