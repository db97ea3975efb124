WITH stored AS (
    SELECT '0x351e714cfb003334a76a7ef86f7a48e7aa0f17c1' AS contract, log_index, block_number,
           '0x' || regexp_replace(lower(transaction_hash), '^0x', '') AS spelled,
           sender, receiver, value::VARCHAR::BIGNUM AS value
    FROM transfers QUALIFY id = min(id) OVER (PARTITION BY spelled, log_index)
), exported AS (
    SELECT contract, log_index, block_number, transaction_hash AS spelled,
           args ->> 'from', args ->> 'to', (args ->> 'value')::BIGNUM
    FROM indexed_events WHERE event_type = 'Transfer'
), sides AS (
    SELECT contract, block_number, unnest([sender, receiver]) AS address,
           unnest([-value, value]) AS change
    FROM (FROM stored UNION ALL FROM exported ANTI JOIN stored USING (contract, spelled, log_index))
), totals AS (
    SELECT contract, symbol, decimals, count(address) // 2 AS transfers,
           min(block_number) AS first_block, max(block_number) AS last_block,
           count(DISTINCT address) FILTER (balance > 0::BIGNUM AND address <> $zero_address)
               AS holders,
           coalesce((sum(change) FILTER (address <> $zero_address))::VARCHAR, '0') AS issued
    FROM token_contracts
    LEFT JOIN (SELECT *, sum(change) OVER (PARTITION BY contract, address) AS balance FROM sides)
        USING (contract)
    GROUP BY ALL
), padded AS (
    SELECT *, ltrim(issued, '-') AS digits,
           repeat('0', decimals + 1 - length(digits)) || digits AS text
    FROM totals
)
SELECT contract, symbol, transfers, first_block, last_block, holders, issued,
       if(issued = digits, '', '-') || left(text, length(text) - decimals)
           || if(decimals = 0, '', '.' || right(text, decimals)) AS issued_tokens
FROM padded
