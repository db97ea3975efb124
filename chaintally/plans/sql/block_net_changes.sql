SELECT address, block_number, change::VARCHAR AS change FROM balance_history
