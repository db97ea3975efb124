WITH batches AS (
    SELECT batch_id, count(*) AS offered, count(reason) AS invalid
    FROM checked_arrivals GROUP BY ALL
), added AS (
    SELECT min(batch_id) AS batch_id
    FROM checked_arrivals JOIN batches USING (batch_id)
    ANTI JOIN stored_keys USING (event_type, transaction_hash, log_index)
    WHERE invalid = 0 GROUP BY event_type, transaction_hash, log_index
)
SELECT *, (SELECT count(*) FROM added a WHERE a.batch_id = b.batch_id) AS inserted,
       invalid = 0 AS committed
FROM batches b
