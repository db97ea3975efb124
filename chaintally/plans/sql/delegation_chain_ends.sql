WITH RECURSIVE onward AS (
    SELECT delegator, delegate FROM delegations WHERE delegate NOT IN (delegator, $zero_address)
), chains(address, end_address, hops) AS (
    SELECT DISTINCT account, account, 0::BIGINT
    FROM delegations, unnest([delegator, delegate]) AS named(account)
    WHERE account NOT IN (SELECT delegator FROM onward)
    UNION ALL SELECT delegator, end_address, hops + 1 FROM chains JOIN onward ON delegate = address
)
SELECT delegator, end_address, hops, hops IS NULL AS loops
FROM delegations LEFT JOIN chains ON address = delegator
