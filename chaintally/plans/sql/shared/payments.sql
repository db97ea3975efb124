SELECT * FROM transfers WHERE value > 0 AND sender <> receiver
