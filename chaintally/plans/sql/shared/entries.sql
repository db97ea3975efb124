SELECT id, place, block_number, 'debit' AS side, sender AS address, receiver AS counterparty,
       -value AS change
FROM transfers
UNION ALL
SELECT id, place, block_number, 'credit', receiver, sender, value FROM transfers
