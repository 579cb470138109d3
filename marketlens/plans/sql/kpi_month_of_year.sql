WITH m AS (
  SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month, count(DISTINCT o.order_id) AS total_orders,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS g
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id
  WHERE o.order_status NOT IN ('canceled', 'unavailable')
  GROUP BY 1
)
SELECT substr(month, 6, 2) AS month_of_year, CAST(sum(total_orders) AS BIGINT) AS total_orders, CAST(sum(g) AS DOUBLE) AS gross_revenue
FROM m WHERE month IS NOT NULL GROUP BY 1 ORDER BY 1
