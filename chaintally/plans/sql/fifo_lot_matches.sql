WITH lots AS (
    SELECT *, sum(abs(change)) OVER (PARTITION BY address, side ORDER BY place) AS high,
           high - abs(change) AS low
    FROM entries WHERE change <> 0 AND address NOT IN (counterparty, $zero_address)
)
SELECT s.id AS sent_id, r.id AS received_id, s.address,
       (least(s.high, r.high) - greatest(s.low, r.low))::VARCHAR AS amount,
       s.block_number - r.block_number AS blocks_held
FROM lots s JOIN lots r ON r.address = s.address AND r.low < s.high AND s.low < r.high
WHERE s.side = 'debit' AND r.side = 'credit'
