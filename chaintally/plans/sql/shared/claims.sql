SELECT place, block_number, lower(args ->> 'claimant') AS claimant,
       (args ->> 'amount')::HUGEINT AS amount
FROM checked_events WHERE event_type = 'Claim' AND faults = []
