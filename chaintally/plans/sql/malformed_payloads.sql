SELECT id, event_type,
       if(signature IS NOT NULL AND json_type(args) = 'OBJECT', faults[1], NULL) AS argument,
       CASE WHEN signature IS NULL THEN 'unknown_event'
            WHEN json_type(args) <> 'OBJECT' THEN 'not_object'
            WHEN json_extract_string(args, '$.' || faults[1]) IS NULL THEN 'missing'
            ELSE 'invalid' END AS reason
FROM checked_events WHERE signature IS NULL OR faults <> []
