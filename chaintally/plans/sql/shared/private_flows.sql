SELECT sender, receiver, sum(value) AS volume FROM payments
WHERE sender NOT IN (FROM services) AND receiver NOT IN (FROM services) GROUP BY ALL
