WITH r AS (
  SELECT k.category, CAST(month(o.order_purchase_timestamp) AS INTEGER) AS month_of_year,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS revenue
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id JOIN c_categories k ON l.product_id = k.product_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY 1, 2
), t AS (
  SELECT category, month_of_year, revenue, CAST(revenue * 100 AS BIGINT) AS c,
         CAST(sum(revenue) OVER (PARTITION BY category) * 100 AS BIGINT) AS tc
  FROM r WHERE revenue IS NOT NULL
)
SELECT category, month_of_year, CAST(revenue AS DOUBLE) AS revenue,
       CASE WHEN tc <> 0 THEN sign(c) * ((2 * abs(c) * 120000 + tc) // (2 * tc)) / 100 END AS seasonality_index
FROM t
ORDER BY 1, 2
