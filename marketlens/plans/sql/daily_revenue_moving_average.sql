WITH d AS (
  SELECT CAST(o.order_purchase_timestamp AS DATE) AS day,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS revenue
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable') AND o.order_purchase_timestamp IS NOT NULL
  GROUP BY 1
), w AS (
  SELECT a.day, a.revenue, sum(b.revenue) AS r7
  FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
  GROUP BY a.day, a.revenue
)
SELECT day, CAST(revenue AS DOUBLE) AS revenue, CAST(r7 AS DOUBLE) AS revenue_7d,
       ((2 * CAST(r7 * 100 AS HUGEINT) * 100 + 700) // (2 * 700)) / 100 AS avg_7d
FROM w ORDER BY day
