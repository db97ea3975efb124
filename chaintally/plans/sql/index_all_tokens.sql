WITH held AS (
    SELECT contract, address, sum(change) AS balance
    FROM (SELECT contract, unnest([args ->> 'from', args ->> 'to']) AS address,
                 unnest([-((args ->> 'value')::BIGNUM), (args ->> 'value')::BIGNUM]) AS change
          FROM indexed_events WHERE event_type = 'Transfer')
    GROUP BY ALL
), ranked AS (
    SELECT contract, address,
           row_number() OVER (PARTITION BY contract ORDER BY balance DESC, address) AS holder_rank
    FROM held WHERE balance > 0::BIGNUM QUALIFY holder_rank <= 1000
), chosen AS (
    SELECT contract, args ->> 'delegator' AS address, arg_max(args ->> 'toDelegate', id) AS delegate
    FROM indexed_events WHERE event_type = 'DelegateChanged' GROUP BY ALL
), votes AS (
    SELECT contract, args ->> 'delegate' AS address,
           arg_max(args ->> 'newBalance', id) AS voting_power
    FROM indexed_events WHERE event_type = 'DelegateVotesChanged' GROUP BY ALL
)
SELECT contract, address, balance::VARCHAR AS current_balance, holder_rank, delegate, voting_power
FROM held LEFT JOIN ranked USING (contract, address)
FULL JOIN chosen USING (contract, address) FULL JOIN votes USING (contract, address)
