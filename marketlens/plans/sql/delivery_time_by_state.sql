WITH d AS (
  SELECT b.customer_state, o.order_id,
         CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS HUGEINT) AS a,
         CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_estimated_delivery_date) AS HUGEINT) AS e,
         CAST(date_diff('microsecond', o.order_delivered_customer_date, o.order_estimated_delivery_date) AS HUGEINT) AS h
  FROM c_orders o JOIN c_buyers b ON o.customer_id = b.customer_id
  WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT customer_state, count(order_id) AS delivered_orders,
         sum(a) * 10 AS sa, count(a) AS na, sum(e) * 10 AS se, count(e) AS ne, sum(h) * 10 AS sh, count(h) AS nh
  FROM d GROUP BY 1
)
SELECT customer_state, delivered_orders,
       sign(sa) * ((2 * abs(sa) + na * 86400000000) // (2 * na * 86400000000)) / 10 AS avg_actual_days,
       sign(se) * ((2 * abs(se) + ne * 86400000000) // (2 * ne * 86400000000)) / 10 AS avg_estimated_days,
       sign(sh) * ((2 * abs(sh) + nh * 86400000000) // (2 * nh * 86400000000)) / 10 AS avg_days_ahead_of_estimate
FROM g
ORDER BY CAST(sa AS DOUBLE) / na DESC, customer_state
