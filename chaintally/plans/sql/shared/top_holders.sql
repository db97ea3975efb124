SELECT *, row_number() OVER (ORDER BY balance DESC, address) AS holder_rank
FROM balances WHERE balance > 0 QUALIFY holder_rank <= 1000
