SELECT block_number, l.block_hash,
       '0x' || regexp_replace(lower(h.block_hash), '^0x', '') AS prevailing_hash, count(*) AS logs,
       count(DISTINCT lower(transaction_hash)) AS transactions,
       count(DISTINCT contract) AS contracts
FROM checked_logs l JOIN block_headers h USING (block_number)
WHERE l.block_hash <> prevailing_hash GROUP BY ALL
