SELECT address, block_number AS latest_block_number, balance::VARCHAR AS current_balance
FROM balances
