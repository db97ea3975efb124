SELECT probe_id,
       if(regexp_full_match(lower(p.address), '0x[0-9a-f]{40}') AND p.block_number IS NOT NULL,
          coalesce(balance, 0)::VARCHAR, NULL) AS balance,
       h.block_number AS as_of_block
FROM account_probes p
ASOF LEFT JOIN balance_history h
  ON h.address = lower(p.address) AND p.block_number >= h.block_number
