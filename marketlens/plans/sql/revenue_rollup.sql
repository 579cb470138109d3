WITH j AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, b.customer_state, c.category, o.order_id,
         CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2)) AS g
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id
  JOIN c_buyers b ON o.customer_id = b.customer_id
  JOIN c_categories c ON l.product_id = c.product_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
), r AS (
  SELECT 3 AS level, month, customer_state, category, count(DISTINCT order_id) AS orders, sum(g) AS revenue FROM j GROUP BY month, customer_state, category
  UNION ALL
  SELECT 2, month, customer_state, NULL, count(DISTINCT order_id), sum(g) FROM j GROUP BY month, customer_state
  UNION ALL
  SELECT 1, month, NULL, NULL, count(DISTINCT order_id), sum(g) FROM j GROUP BY month
  UNION ALL
  SELECT 0, NULL, NULL, NULL, count(DISTINCT order_id), sum(g) FROM j
)
SELECT CAST(level AS INTEGER) AS level, month, customer_state, category, orders, CAST(revenue AS DOUBLE) AS revenue
FROM r ORDER BY level, month NULLS FIRST, customer_state NULLS FIRST, category NULLS FIRST
