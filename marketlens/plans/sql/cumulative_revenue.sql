WITH m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS revenue
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY 1
), p AS (
  SELECT month, revenue,
         sum(revenue) OVER (ORDER BY month NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(revenue) OVER () AS total
  FROM m
)
SELECT month, CAST(revenue AS DOUBLE) AS revenue, CAST(cum AS DOUBLE) AS cumulative_revenue,
       sign(revenue) * ((2 * abs(CAST(revenue * 100 AS HUGEINT)) * 10000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 100 AS monthly_share_pct
FROM p
ORDER BY month NULLS FIRST
