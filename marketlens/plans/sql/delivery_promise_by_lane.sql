WITH d AS (
  SELECT DISTINCT o.order_id, s.seller_state, b.customer_state, o.order_purchase_timestamp AS p, o.order_delivered_customer_date AS a, o.order_estimated_delivery_date AS e
  FROM c_orders o JOIN c_lines l ON l.order_id = o.order_id JOIN c_sellers s ON s.seller_id = l.seller_id JOIN c_buyers b ON b.customer_id = o.customer_id
  WHERE o.order_status = 'delivered' AND p IS NOT NULL AND a IS NOT NULL AND e IS NOT NULL
), ranked AS (
  SELECT *, date_diff('microsecond', p, a) AS took, row_number() OVER (PARTITION BY seller_state, customer_state ORDER BY a - p) AS place,
    count(*) OVER (PARTITION BY seller_state, customer_state) AS n
  FROM d
)
SELECT seller_state, customer_state, count(*) AS deliveries,
  round(sum(date_diff('microsecond', p, e)) / 86400000000.0 / count(*) + 1e-9, 2) AS promised_days,
  round(100.0 * count(*) FILTER (a <= e) / count(*) + 1e-9, 2) AS kept_pct,
  greatest(0, CAST(ceil(min(took) FILTER (place * 10 >= n * 9) / 86400000000.0) AS BIGINT)) AS new_promise_days
FROM ranked GROUP BY 1, 2 ORDER BY 1, 2
