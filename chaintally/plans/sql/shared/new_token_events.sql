SELECT * RENAME (contract AS address) FROM indexed_events
WHERE contract = '0x0816b7beed9a1eb6102880559384226e5f165d4f'
