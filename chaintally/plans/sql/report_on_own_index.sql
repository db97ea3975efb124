WITH history AS (
    SELECT contract, address, sum(change) AS change,
           sum(sum(change)) OVER (PARTITION BY contract, address ORDER BY block_number) AS balance
    FROM (SELECT contract, block_number, unnest([args ->> 'from', args ->> 'to']) AS address,
                 unnest([-((args ->> 'value')::BIGNUM), (args ->> 'value')::BIGNUM]) AS change
          FROM indexed_events WHERE event_type = 'Transfer')
    GROUP BY contract, address, block_number
), steps AS (
    SELECT contract, event_type, coalesce(args ->> 'delegator', args ->> 'delegate') AS address,
           coalesce(args ->> 'fromDelegate', args ->> 'previousBalance') AS stated,
           coalesce(args ->> 'toDelegate', args ->> 'newBalance') AS outcome,
           coalesce(lag(outcome) OVER own, if(event_type = 'DelegateChanged', $zero_address, '0'))
               AS expected,
           lead(id) OVER own IS NULL AS is_last
    FROM indexed_events WHERE event_type <> 'Transfer'
    WINDOW own AS (PARTITION BY contract, event_type, address ORDER BY id)
), backed AS (
    SELECT contract, outcome AS address, sum(change)::VARCHAR AS backing
    FROM steps JOIN history USING (contract, address)
    WHERE is_last AND event_type = 'DelegateChanged' GROUP BY contract, outcome
), compared AS (
    SELECT contract, address, coalesce(outcome, '0') <> coalesce(backing, '0') AS differs
    FROM (FROM steps WHERE is_last AND event_type = 'DelegateVotesChanged')
    FULL JOIN backed USING (contract, address)
)
SELECT t.contract,
       (SELECT count(*) FROM indexed_events e WHERE e.contract = t.contract) AS events,
       (SELECT count(*) FROM indexed_events e
        WHERE e.contract = t.contract AND block_timestamp IS NULL) AS untimed_events,
       (SELECT count(*) FROM indexed_events e JOIN block_headers h USING (block_number)
        WHERE e.contract = t.contract AND e.block_hash <> lower(h.block_hash)) AS orphaned_events,
       (SELECT count(DISTINCT address) FROM history h WHERE h.contract = t.contract
        AND balance < 0::BIGNUM AND address <> $zero_address) AS overdrawn_accounts,
       (SELECT count(*) FROM compared c WHERE c.contract = t.contract
        AND differs AND address <> $zero_address) AS mismatched_delegates,
       (SELECT count(*) FROM steps s WHERE s.contract = t.contract AND stated <> expected)
           AS continuity_breaks
FROM token_contracts t
