WITH RECURSIVE links AS (
    SELECT sender AS a, receiver AS b FROM private_flows
    UNION SELECT receiver, sender FROM private_flows
), reach(origin, address) AS (
    SELECT a, a FROM links
    UNION SELECT origin, b FROM reach JOIN links ON a = address WHERE b > origin
)
SELECT address, component, count(*) OVER members AS component_size,
       count(*) FILTER (address IN (SELECT claimant FROM claims)) OVER members AS claimants
FROM (SELECT address, min(origin) AS component FROM reach GROUP BY address)
WINDOW members AS (PARTITION BY component)
