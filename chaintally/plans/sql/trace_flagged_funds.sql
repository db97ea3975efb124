WITH RECURSIVE spreading AS (
    SELECT * FROM payments WHERE sender NOT IN (FROM services)
), tainted(address, since) AS (
    SELECT lower(address), 0::BIGINT FROM account_labels WHERE category = 'scam'
    UNION SELECT receiver, place FROM tainted JOIN spreading ON sender = address AND place > since
)
SELECT receiver AS address, arg_min(id, place) AS first_event_id, min(block_number) AS first_block,
       count(*) AS tainted_transfers, sum(value)::VARCHAR AS tainted_value
FROM spreading WHERE place IN (SELECT since FROM tainted) GROUP BY receiver
