SELECT payment_type, n, ((2 * n * 1000 + t) // (2 * t)) / 10 AS pct
FROM (SELECT payment_type, count(*) AS n, sum(count(*)) OVER () AS t FROM c_payments WHERE payment_type IS NOT NULL GROUP BY 1)
ORDER BY n DESC, payment_type
