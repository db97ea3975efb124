WITH ranked AS (
    SELECT *, row_number() OVER ranking AS place, sum(votes) OVER ranking AS so_far,
           sum(votes) OVER (PARTITION BY snapshot_id) AS total
    FROM snapshot_powers
    WINDOW ranking AS (PARTITION BY snapshot_id ORDER BY votes DESC, delegate_address)
), supplies AS (
    SELECT snapshot_id, -balance AS supply FROM snapshot_balances
    WHERE address = $zero_address AND balance < 0
)
SELECT snapshot_id, count(votes) AS delegates, coalesce(sum(votes), 0)::VARCHAR AS total_power,
       coalesce(sum(votes), 0) / min(supply) AS delegated_share,
       min(place) FILTER (2 * so_far > total) AS majority_delegates,
       sum(pow(votes / total, 2)) AS herfindahl
FROM vote_snapshots LEFT JOIN ranked USING (snapshot_id) LEFT JOIN supplies USING (snapshot_id)
GROUP BY snapshot_id
