WITH held AS (
    SELECT contract, address, sum(change)::VARCHAR AS current_balance,
           max(block_number) AS latest_block_number
    FROM (SELECT contract, block_number, unnest([args ->> 'from', args ->> 'to']) AS address,
                 unnest([-((args ->> 'value')::BIGNUM), (args ->> 'value')::BIGNUM]) AS change
          FROM listed_events WHERE event_type = 'Transfer')
    GROUP BY ALL
), chosen AS (
    SELECT contract, args ->> 'delegator' AS address, args ->> 'toDelegate' AS delegate,
           block_timestamp AS delegated_timestamp
    FROM listed_events WHERE event_type = 'DelegateChanged'
    QUALIFY id = max(id) OVER (PARTITION BY contract, address)
), votes AS (
    SELECT contract, args ->> 'delegate' AS address, args ->> 'newBalance' AS voting_power,
           block_timestamp AS power_timestamp
    FROM listed_events WHERE event_type = 'DelegateVotesChanged'
    QUALIFY id = max(id) OVER (PARTITION BY contract, address)
)
SELECT contract, address, current_balance, latest_block_number, delegate, delegated_timestamp,
       if(delegate IS NULL, NULL, coalesce(current_balance, '0')) AS delegator_balance,
       voting_power, power_timestamp
FROM held FULL JOIN chosen USING (contract, address) FULL JOIN votes USING (contract, address)
