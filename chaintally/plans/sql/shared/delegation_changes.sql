SELECT * EXCLUDE (address), lower(args ->> 'delegator') AS delegator,
       lower(args ->> 'fromDelegate') AS prior_delegate, lower(args ->> 'toDelegate') AS delegate
FROM checked_events WHERE event_type = 'DelegateChanged' AND faults = []
