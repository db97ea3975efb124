WITH orphans AS (
    SELECT id FROM checked_events JOIN block_headers h USING (block_number)
    WHERE block_key <> '0x' || regexp_replace(lower(h.block_hash), '^0x', '')
), facts AS (
    SELECT id, place, address, change FROM entries
    UNION ALL BY NAME SELECT id, place, delegate_address AS address, power FROM power_changes
    UNION ALL BY NAME SELECT id, place, delegator AS address, delegate FROM delegation_changes
)
SELECT address, coalesce(sum(change), 0)::VARCHAR AS balance_before,
       coalesce(sum(change) FILTER (stays), 0)::VARCHAR AS balance_after,
       coalesce(arg_max(power, place), 0)::VARCHAR AS power_before,
       coalesce(arg_max(power, place) FILTER (stays), 0)::VARCHAR AS power_after,
       arg_max(delegate, place) AS delegate_before,
       arg_max(delegate, place) FILTER (stays) AS delegate_after
FROM (SELECT *, id NOT IN (FROM orphans) AS stays FROM facts)
GROUP BY address
HAVING balance_before <> balance_after OR power_before <> power_after
    OR delegate_before IS DISTINCT FROM delegate_after
