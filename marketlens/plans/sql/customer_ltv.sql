SELECT customer_unique_id, customer_state, total_orders, CAST(ltv AS DOUBLE) AS lifetime_value,
       sign(gc) * ((2 * abs(gc) + n * 100) // (2 * n * 100)) / 100 AS avg_order_value,
       first_order, last_order
FROM (
  SELECT b.customer_unique_id, b.customer_state, count(DISTINCT o.order_id) AS total_orders,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS ltv,
         CAST(sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) * 10000 AS HUGEINT) AS gc,
         count(*) AS n,
         min(o.order_purchase_timestamp) AS first_order, max(o.order_purchase_timestamp) AS last_order
  FROM c_buyers b JOIN c_orders o ON b.customer_id = o.customer_id JOIN c_lines l ON o.order_id = l.order_id
  GROUP BY 1, 2
)
ORDER BY ltv DESC, customer_unique_id, customer_state
LIMIT 20
