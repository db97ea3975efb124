WITH chunks AS (
    SELECT contract, event_type, head, unnest(range(start_block, head + 1, 100000)) AS chunk_start
    FROM event_definitions, token_contracts, (SELECT max(block_number) AS head FROM block_headers)
    WHERE is_core
), counted AS (
    SELECT c.contract, c.event_type, chunk_start, least(chunk_start + 99999, head) AS chunk_end,
           count(block_hash) AS n_events
    FROM chunks c LEFT JOIN checked_logs l
      ON l.contract = c.contract AND l.event_type = c.event_type
     AND block_number BETWEEN chunk_start AND least(chunk_start + 99999, head)
    GROUP BY ALL
)
SELECT *, (sum(n_events) OVER (PARTITION BY contract, event_type))::BIGINT AS type_total
FROM counted
