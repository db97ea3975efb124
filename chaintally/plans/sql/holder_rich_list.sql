SELECT address, row_number() OVER ranking AS holder_rank,
       balance // 1000000000000000000 || '.' || right(repeat('0', 18) || balance, 18) AS tokens,
       balance / sum(balance) OVER () AS share,
       sum(balance) OVER ranking / sum(balance) OVER () AS cumulative_share
FROM holders WINDOW ranking AS (ORDER BY balance DESC, address)
