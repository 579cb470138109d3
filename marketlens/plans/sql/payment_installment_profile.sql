WITH p AS (
  SELECT order_id, max(payment_installments) AS installments, sum(CAST(payment_value AS DECIMAL(18,2))) AS value
  FROM c_payments GROUP BY 1
), l AS (
  SELECT order_id, max(CASE WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 1 ELSE 0 END) AS late
  FROM c_orders
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  GROUP BY 1
), g AS (
  SELECT p.installments, count(*) AS n_orders, sum(p.value) AS value_sum, count(p.value) AS n_value,
         CAST(sum(CAST(p.value * 100 AS BIGINT)) AS BIGINT) AS value_cents,
         count(l.late) AS n_measured, CAST(coalesce(sum(l.late), 0) AS BIGINT) AS n_late
  FROM p LEFT JOIN l ON p.order_id = l.order_id GROUP BY 1
)
SELECT installments AS payment_installments, n_orders, CAST(value_sum AS DOUBLE) AS total_value,
       CASE WHEN n_value > 0 THEN sign(value_cents) * ((2 * abs(value_cents) + n_value) // (2 * n_value)) / 100 END AS avg_order_value,
       n_measured, n_late,
       CASE WHEN n_measured > 0 THEN ((2 * n_late * 10000 + n_measured) // (2 * n_measured)) / 100 END AS late_pct
FROM g
ORDER BY 1 NULLS FIRST
