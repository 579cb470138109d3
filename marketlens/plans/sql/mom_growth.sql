WITH m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS revenue
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY 1
), p AS (
  SELECT month, revenue, lag(revenue) OVER (ORDER BY month NULLS FIRST) AS prev FROM m
)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(prev AS DOUBLE) AS prev_month_revenue,
       CAST(revenue - prev AS DOUBLE) AS revenue_delta,
       CASE WHEN prev <> 0 THEN sign(revenue - prev) * ((2 * abs(CAST((revenue - prev) * 100 AS HUGEINT)) * 10000 + abs(CAST(prev * 100 AS HUGEINT))) // (2 * CAST(prev * 100 AS HUGEINT))) / 100 END AS mom_growth_pct
FROM p
ORDER BY month NULLS FIRST
