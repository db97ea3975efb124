SELECT delegate_address, coalesce(power, 0)::VARCHAR AS reported_power,
       coalesce(delegators, 0) AS delegators, coalesce(delegated, 0)::VARCHAR AS delegated_balance,
       (coalesce(power, 0) - coalesce(delegated, 0))::VARCHAR AS difference
FROM powers FULL JOIN backing USING (delegate_address)
WHERE delegate_address <> $zero_address
