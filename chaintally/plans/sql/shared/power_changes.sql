SELECT * EXCLUDE (address), lower(args ->> 'delegate') AS delegate_address,
       (args ->> 'previousBalance')::HUGEINT AS previous_power,
       (args ->> 'newBalance')::HUGEINT AS power
FROM checked_events WHERE event_type = 'DelegateVotesChanged' AND faults = []
