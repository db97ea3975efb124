SELECT arrival_id, batch_id, event_name AS event_type, args, log_index, transaction_index,
       '0x' || lower(hex(d.transaction_hash)) AS transaction_hash, lower(d.address) AS address,
       '0x' || lower(hex(d.block_hash)) AS block_hash, block_number,
       CASE WHEN event_name IS NULL OR args IS NULL OR log_index IS NULL
                OR transaction_index IS NULL OR d.transaction_hash IS NULL OR d.address IS NULL
                OR d.block_hash IS NULL OR block_number IS NULL THEN 'missing_field'
            WHEN length(event_name) > 50 OR length(d.address) > 42
                OR octet_length(d.transaction_hash) > 32 OR octet_length(d.block_hash) > 32
                THEN 'too_long'
            WHEN NOT json_valid(args) THEN 'bad_json'
            WHEN json_type(args) <> 'OBJECT' THEN 'bad_json' END AS reason
FROM decoded_logs d
