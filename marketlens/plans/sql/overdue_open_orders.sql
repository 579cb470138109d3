WITH today AS (SELECT max(order_purchase_timestamp) AS t FROM c_orders),
still_open AS (
  SELECT DISTINCT order_id FROM c_orders WHERE order_status NOT IN ('canceled', 'unavailable')
  EXCEPT
  SELECT order_id FROM c_orders
  WHERE order_status IN ('delivered', 'canceled', 'unavailable') OR order_delivered_customer_date IS NOT NULL
)
SELECT order_id, date_diff('microsecond', max(order_estimated_delivery_date), any_value(t)) / 86400000000.0 AS days_overdue,
  CASE WHEN max(order_delivered_carrier_date) IS NOT NULL THEN 'carrier' WHEN max(order_approved_at) IS NOT NULL THEN 'approved' ELSE 'purchased' END AS last_stage
FROM c_orders JOIN still_open USING (order_id), today
GROUP BY order_id HAVING max(order_estimated_delivery_date) < any_value(t)
ORDER BY days_overdue DESC, order_id
