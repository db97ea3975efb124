WITH sums AS (
    SELECT probe_id, sum(if(side = 'debit', -change, 0)) AS sent,
           sum(if(side = 'credit', change, 0)) AS received
    FROM account_probes p
    LEFT JOIN (SELECT * FROM entries WHERE address = $zero_address) e
      ON e.block_number <= p.block_number
    WHERE p.block_number IS NOT NULL GROUP BY ALL
)
SELECT probe_id, sent::VARCHAR AS minted, received::VARCHAR AS burned,
       (sent - received)::VARCHAR AS total_supply
FROM account_probes LEFT JOIN sums USING (probe_id)
