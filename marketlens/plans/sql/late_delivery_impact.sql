WITH arrivals AS (
  SELECT order_id, max(order_delivered_customer_date) AS arrived,
    max(CASE WHEN order_status = 'delivered' THEN date_diff('microsecond', order_estimated_delivery_date, order_delivered_customer_date) END) AS late
  FROM c_orders GROUP BY 1
), d AS (
  SELECT order_id, arrived, CAST(floor(late / 86400000000.0) AS BIGINT) AS days_late FROM arrivals WHERE late IS NOT NULL
), owned AS (
  SELECT order_id, customer_unique_id AS person, order_status, order_purchase_timestamp AS ts FROM c_orders JOIN c_buyers USING (customer_id)
), came_back AS (
  SELECT DISTINCT d.order_id FROM d JOIN owned a ON a.order_id = d.order_id JOIN owned b ON b.person = a.person
  WHERE b.order_id <> d.order_id AND b.ts > d.arrived AND b.order_status NOT IN ('canceled', 'unavailable')
), s AS (
  SELECT order_id, sum(review_score) AS score, count(review_score) AS n
  FROM (SELECT DISTINCT ON (review_id, order_id) * FROM c_reviews) GROUP BY 1
)
SELECT days_late, count(*) AS orders,
  round(CAST(sum(score) AS DOUBLE) / nullif(sum(n), 0) + 1e-9, 2) AS avg_review_score,
  round(100.0 * count(c.order_id) / count(*) + 1e-9, 2) AS returned_pct
FROM d LEFT JOIN came_back c ON c.order_id = d.order_id LEFT JOIN s ON s.order_id = d.order_id
GROUP BY 1 ORDER BY 1
