WITH granted AS (
    SELECT lower(args ->> 'owner') AS owner, lower(args ->> 'spender') AS spender,
           ltrim(arg_max(args ->> 'value', place), '0') AS approved,
           max(block_number) AS block_number
    FROM checked_events WHERE event_type = 'Approval' AND faults = [] GROUP BY ALL
)
SELECT g.*,
       approved = '115792089237316195423570985008687907853269984665640564039457584007913129639935'
           AS is_unlimited,
       least(TRY_CAST(approved AS HUGEINT), greatest(balance, 0))::VARCHAR AS exposed
FROM granted g LEFT JOIN balances ON address = owner WHERE approved <> ''
