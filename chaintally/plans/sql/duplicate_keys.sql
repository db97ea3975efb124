SELECT check_name, key_text, count(*) AS n_rows, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT id, 'event_key' AS check_name,
           concat_ws(':', event_type, transaction_key, log_index) AS key_text
    FROM checked_events
    UNION ALL SELECT id, 'log_position', concat_ws(':', block_number, log_index) FROM checked_events
    UNION ALL SELECT id, 'delegate_power', concat_ws(':', delegate_address, block_number, log_index)
    FROM power_changes
)
GROUP BY ALL HAVING n_rows > 1
