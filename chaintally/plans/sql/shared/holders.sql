SELECT * FROM balances WHERE balance > 0 AND address <> $zero_address
