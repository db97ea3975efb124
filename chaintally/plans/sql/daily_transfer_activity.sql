WITH first_days AS (
    SELECT min(day) AS day FROM timed_transfers, unnest([sender, receiver]) AS sides(address)
    GROUP BY address
)
SELECT day, count(*) AS transfers, sum(value)::VARCHAR AS volume,
       count(DISTINCT sender) AS senders, count(DISTINCT receiver) AS receivers,
       (SELECT count(*) FROM first_days f WHERE f.day = t.day) AS new_addresses,
       list(value ORDER BY value)[(count(*) + 1) // 2]::VARCHAR AS median_value
FROM timed_transfers t GROUP BY day
