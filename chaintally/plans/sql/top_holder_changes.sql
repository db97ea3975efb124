WITH steps AS (
    SELECT snapshot_id AS later,
           lag(snapshot_id) OVER (ORDER BY block_number, snapshot_id) AS earlier
    FROM vote_snapshots QUALIFY earlier IS NOT NULL
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_id ORDER BY balance DESC, address) AS place
    FROM snapshot_balances
), compared AS (
    SELECT later AS step, address,
           max(place) FILTER (snapshot_id = later AND place <= 1000 AND balance > 0) AS holder_rank,
           max(place) FILTER (snapshot_id = earlier AND place <= 1000 AND balance > 0)
               AS previous_rank,
           sum(if(snapshot_id = later, balance, -balance)) AS change
    FROM steps JOIN placed ON snapshot_id IN (earlier, later) GROUP BY ALL
)
SELECT step AS snapshot_id, address, holder_rank, previous_rank,
       CASE WHEN holder_rank IS NULL THEN 'left' WHEN previous_rank IS NULL THEN 'entered'
            ELSE 'stayed' END AS status,
       change::VARCHAR AS balance_change
FROM compared WHERE coalesce(holder_rank, previous_rank) IS NOT NULL
