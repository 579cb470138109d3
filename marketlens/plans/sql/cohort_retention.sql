WITH b AS (
  SELECT DISTINCT c.customer_unique_id, date_trunc('month', o.order_purchase_timestamp) AS m
  FROM c_orders o JOIN c_buyers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
), f AS (
  SELECT customer_unique_id, min(m) AS cohort FROM b GROUP BY 1
), s AS (
  SELECT cohort, count(*) AS cohort_size FROM f GROUP BY 1
), a AS (
  SELECT f.cohort, CAST(date_diff('month', f.cohort, b.m) AS INTEGER) AS months_since, count(*) AS active
  FROM b JOIN f ON b.customer_unique_id = f.customer_unique_id GROUP BY 1, 2
)
SELECT strftime(a.cohort, '%Y-%m') AS cohort_month, a.months_since, s.cohort_size, a.active,
       ((2 * a.active * 10000 + s.cohort_size) // (2 * s.cohort_size)) / 100 AS retention_pct
FROM a JOIN s ON a.cohort = s.cohort
ORDER BY 1, 2
