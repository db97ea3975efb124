SELECT id, event_type, delegate_address AS address, lag(id) OVER history AS previous_id,
       previous_power::VARCHAR AS stated, (lag(power, 1, 0) OVER history)::VARCHAR AS expected
FROM power_changes WINDOW history AS (PARTITION BY delegate_address ORDER BY place)
QUALIFY stated <> expected
UNION ALL
SELECT id, event_type, delegator, lag(id) OVER choices, prior_delegate AS stated,
       lag(delegate, 1, $zero_address) OVER choices AS expected
FROM delegation_changes WINDOW choices AS (PARTITION BY delegator ORDER BY place)
QUALIFY stated <> expected
