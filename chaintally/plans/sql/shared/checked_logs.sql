-- Distinct logs with the first reason why they cannot be decoded.
SELECT l.*, lower(address) AS contract, d.*,
       CASE WHEN event_type IS NULL THEN 'unknown_event'
            WHEN len(topics) <> 1 + len(addresses) OR len(topics) <> len(list_filter(
                topics, lambda topic: regexp_full_match(lower(topic), '0x[0-9a-f]{64}')))
                THEN 'bad_topics'
            WHEN data IS NULL OR length(data) <> 2 + 64 * len(others)
                OR NOT regexp_full_match(lower(data), '0x[0-9a-f]*') THEN 'bad_data'
            WHEN transaction_hash IS NULL OR transaction_index IS NULL
                OR NOT regexp_full_match(lower(transaction_hash), '0x[0-9a-f]{64}')
                THEN 'bad_transaction' END AS reason
FROM (SELECT *, count(*) AS copies FROM raw_logs GROUP BY ALL) l
LEFT JOIN event_definitions d ON signature = lower(topics[1])
