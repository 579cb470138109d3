WITH d AS (
  SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, order_id,
         order_delivered_customer_date > order_estimated_delivery_date AS late,
         CAST(date_diff('microsecond', order_delivered_customer_date, order_estimated_delivery_date) AS HUGEINT) AS e
  FROM c_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT month, count(DISTINCT order_id) AS orders, count(DISTINCT CASE WHEN late THEN order_id END) AS late_orders,
         sum(e) * 100 AS se, count(e) AS ne
  FROM d GROUP BY 1
)
SELECT month, orders, late_orders, ((2 * late_orders * 10000 + orders) // (2 * orders)) / 100 AS late_pct,
       sign(se) * ((2 * abs(se) + ne * 86400000000) // (2 * ne * 86400000000)) / 100 AS avg_days_early
FROM g ORDER BY month
