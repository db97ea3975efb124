WITH RECURSIVE reach(a, b) AS (
    SELECT sender, receiver FROM private_flows
    UNION SELECT a, receiver FROM reach JOIN private_flows ON sender = b
), members AS (
    SELECT there.a AS address, min(there.b) AS group_id, count(*) AS group_size
    FROM reach there JOIN reach back ON back.a = there.b AND back.b = there.a GROUP BY there.a
), volumes AS (
    SELECT s.group_id, sum(volume)::VARCHAR AS inner_volume
    FROM private_flows JOIN members s ON s.address = sender JOIN members r ON r.address = receiver
    WHERE s.group_id = r.group_id GROUP BY ALL
)
SELECT * FROM members JOIN volumes USING (group_id)
