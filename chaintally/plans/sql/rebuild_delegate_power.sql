WITH terms AS (
    SELECT delegator AS address, arg_max(delegate, place) AS delegate, block_number AS since,
           lead(block_number) OVER (PARTITION BY delegator ORDER BY block_number) AS until
    FROM delegation_changes GROUP BY delegator, block_number
), shifts AS (
    -- An entry counts for a delegate from when both exist until the delegation ends.
    SELECT delegate, unnest([greatest(block_number, since), until]) AS block_number,
           unnest([change, -change]) AS shift
    FROM terms JOIN entries e USING (address) WHERE coalesce(e.block_number < until, true)
)
SELECT delegate AS delegate_address, block_number,
       (sum(sum(shift)) OVER (PARTITION BY delegate ORDER BY block_number))::VARCHAR
           AS derived_power,
       sum(shift)::VARCHAR AS power_change
FROM shifts WHERE delegate <> $zero_address AND block_number IS NOT NULL
GROUP BY delegate, block_number HAVING sum(shift) <> 0
