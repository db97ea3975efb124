SELECT * EXCLUDE (address), lower(args ->> 'from') AS sender, lower(args ->> 'to') AS receiver,
       (args ->> 'value')::HUGEINT AS value
FROM checked_events WHERE event_type = 'Transfer' AND faults = []
