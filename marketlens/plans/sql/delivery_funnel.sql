WITH d AS (
  SELECT b.customer_state, o.order_id,
         CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_approved_at) AS HUGEINT) AS s1,
         CAST(date_diff('microsecond', o.order_approved_at, o.order_delivered_carrier_date) AS HUGEINT) AS s2,
         CAST(date_diff('microsecond', o.order_delivered_carrier_date, o.order_delivered_customer_date) AS HUGEINT) AS s3,
         CAST(date_diff('microsecond', o.order_purchase_timestamp, o.order_delivered_customer_date) AS HUGEINT) AS s4
  FROM c_orders o JOIN c_buyers b ON o.customer_id = b.customer_id
  WHERE o.order_status = 'delivered' AND o.order_approved_at IS NOT NULL
    AND o.order_delivered_carrier_date IS NOT NULL AND o.order_delivered_customer_date IS NOT NULL
), g AS (
  SELECT customer_state, count(order_id) AS orders,
         sum(s1) * 10 AS a1, count(s1) AS n1, sum(s2) * 10 AS a2, count(s2) AS n2,
         sum(s3) * 10 AS a3, count(s3) AS n3, sum(s4) * 10 AS a4, count(s4) AS n4
  FROM d GROUP BY 1
)
SELECT customer_state, orders,
       sign(a1) * ((2 * abs(a1) + n1 * 3600000000) // (2 * n1 * 3600000000)) / 10 AS hrs_to_approval,
       sign(a2) * ((2 * abs(a2) + n2 * 3600000000) // (2 * n2 * 3600000000)) / 10 AS hrs_approval_to_carrier,
       sign(a3) * ((2 * abs(a3) + n3 * 3600000000) // (2 * n3 * 3600000000)) / 10 AS hrs_carrier_to_customer,
       sign(a4) * ((2 * abs(a4) + n4 * 3600000000) // (2 * n4 * 3600000000)) / 10 AS hrs_total_end_to_end
FROM g
ORDER BY CAST(a4 AS DOUBLE) / n4 DESC, customer_state
