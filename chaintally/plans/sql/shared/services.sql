SELECT lower(address) AS address FROM account_labels
WHERE category IN ('exchange', 'pool', 'treasury')
UNION SELECT $zero_address
