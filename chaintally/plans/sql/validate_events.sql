SELECT arrival_id, event_type, transaction_hash, address, block_hash, reason FROM checked_arrivals
