SELECT probe_id,
       if(regexp_full_match(lower(address), '0x[0-9a-f]{40}') AND p.block_number IS NOT NULL,
          coalesce(arg_max(power, place), 0)::VARCHAR, NULL) AS voting_power,
       max(c.block_number) AS as_of_block
FROM account_probes p
LEFT JOIN power_changes c ON delegate_address = lower(address) AND c.block_number <= p.block_number
GROUP BY probe_id, address, p.block_number
