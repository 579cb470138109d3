WITH j AS (
  SELECT s.seller_state, o.order_id,
         o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
         CAST(date_diff('microsecond', o.order_estimated_delivery_date, o.order_delivered_customer_date) AS HUGEINT) AS od
  FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id JOIN c_sellers s ON l.seller_id = s.seller_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT seller_state, count(DISTINCT order_id) AS total_orders, count(*) FILTER (WHERE late) AS late_deliveries,
         sum(CASE WHEN late THEN od END) * 10 AS so
  FROM j GROUP BY 1
)
SELECT seller_state, total_orders, late_deliveries,
       ((2 * late_deliveries * 10000 + total_orders) // (2 * total_orders)) / 100 AS late_pct,
       CASE WHEN late_deliveries > 0 THEN sign(so) * ((2 * abs(so) + late_deliveries * 86400000000) // (2 * late_deliveries * 86400000000)) / 10 END AS avg_days_overdue
FROM g
ORDER BY late_pct DESC, seller_state
