WITH counted AS (
  SELECT b.customer_state, c.category, s.seller_state, s.seller_id, CAST(l.price AS DECIMAL(18,2)) AS price
  FROM (SELECT DISTINCT order_id, customer_id FROM c_orders) o JOIN c_buyers b ON b.customer_id = o.customer_id
  JOIN c_lines l ON l.order_id = o.order_id JOIN c_sellers s ON s.seller_id = l.seller_id JOIN c_categories c ON c.product_id = l.product_id
)
SELECT customer_state, category, count(*) AS items, CAST(sum(price) AS DOUBLE) AS revenue,
  round(100.0 * count(*) FILTER (seller_state = customer_state) / count(*) + 1e-9, 2) AS local_pct,
  (SELECT count(DISTINCT seller_id) FROM counted x WHERE x.seller_state = counted.customer_state AND x.category = counted.category) AS local_sellers
FROM counted GROUP BY customer_state, category ORDER BY customer_state, category
