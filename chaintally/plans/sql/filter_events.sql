SELECT request_id, id, e.event_type, block_number, log_index, args
FROM range_requests r JOIN chain_events e
  ON coalesce(r.event_type = e.event_type, true)
 AND coalesce(lower(contract) = lower(address), true)
 AND coalesce(block_number >= from_block, true) AND coalesce(block_number <= to_block, true)
