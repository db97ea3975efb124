WITH categories AS (
    SELECT lower(address) AS address, min(category) AS category FROM account_labels GROUP BY ALL
)
SELECT date_trunc('month', day)::DATE AS month,
       if(sender = $zero_address, 'zero', coalesce(s.category, 'unlabelled')) AS from_category,
       if(receiver = $zero_address, 'zero', coalesce(r.category, 'unlabelled')) AS to_category,
       count(*) AS transfers, sum(value)::VARCHAR AS volume, count(DISTINCT sender) AS senders
FROM timed_transfers
LEFT JOIN categories s ON s.address = sender LEFT JOIN categories r ON r.address = receiver
GROUP BY ALL
