SELECT address, balance::VARCHAR AS balance, block_number, holder_rank AS rank FROM top_holders
