-- Events with their place in chain order, normal hashes, and the names of faulty arguments.
SELECT e.*, signature, row_number() OVER (ORDER BY block_number, log_index, id) AS place,
       '0x' || regexp_replace(lower(transaction_hash), '^0x', '') AS transaction_key,
       '0x' || regexp_replace(lower(block_hash), '^0x', '') AS block_key,
       list_filter(addresses || others, lambda name: NOT coalesce(regexp_full_match(
           lower(json_extract_string(args, '$.' || name)),
           CASE WHEN name IN addresses THEN '0x[0-9a-f]{40}'
                WHEN name = 'merkleRoot' THEN '0x[0-9a-f]{64}'
                ELSE '[0-9]{1,78}' END), false)) AS faults
FROM ledger_events e LEFT JOIN event_definitions USING (event_type)
