WITH p AS (
  SELECT c.customer_unique_id AS person, o.order_id, min(o.order_purchase_timestamp) AS ts
  FROM c_orders o JOIN c_buyers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
    AND c.customer_unique_id IS NOT NULL
  GROUP BY 1, 2
), v AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS g
  FROM c_lines GROUP BY 1
), pp AS (
  SELECT p.person, max(p.ts) AS last, count(*) AS n_orders, coalesce(sum(v.g), 0) AS value
  FROM p LEFT JOIN v ON p.order_id = v.order_id GROUP BY 1
), d AS (
  SELECT *, CAST(date_diff('microsecond', last, (SELECT max(ts) FROM p)) // 86400000000 AS INTEGER) AS days_since_last
  FROM pp
)
SELECT person AS customer_unique_id, last AS last_purchase, days_since_last, n_orders, CAST(value AS DOUBLE) AS lifetime_value
FROM d
WHERE days_since_last > 180
ORDER BY value DESC, person
