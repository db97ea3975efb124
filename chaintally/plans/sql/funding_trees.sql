WITH RECURSIVE fundings AS (
    SELECT receiver AS address, arg_min(sender, place) AS funder, min(place) AS place
    FROM payments WHERE receiver NOT IN (FROM services) GROUP BY receiver
), trees AS (
    SELECT f.*, f.address AS root, 0::BIGINT AS depth
    FROM fundings f ANTI JOIN fundings p ON p.address = f.funder AND p.place < f.place
    UNION ALL
    SELECT f.*, root, depth + 1 FROM trees p JOIN fundings f ON p.address = f.funder
    WHERE p.place < f.place
)
SELECT address, funder, root, depth, count(*) OVER (PARTITION BY root) AS tree_size FROM trees
