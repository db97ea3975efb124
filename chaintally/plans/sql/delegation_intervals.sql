WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY delegator ORDER BY place)
              - row_number() OVER (PARTITION BY delegator, delegate ORDER BY place) AS run
    FROM delegation_changes
)
SELECT delegator, row_number() OVER history AS interval_number, delegate,
       min(block_number) AS from_block, arg_min_null(block_timestamp, place) AS from_timestamp,
       lead(min(block_number)) OVER history AS to_block, count(*) AS n_events
FROM runs GROUP BY delegator, delegate, run
WINDOW history AS (PARTITION BY delegator ORDER BY min(place))
