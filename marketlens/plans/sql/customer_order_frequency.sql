WITH p AS (
  SELECT b.customer_unique_id, count(DISTINCT o.order_id) AS n_orders
  FROM c_buyers b JOIN c_orders o ON b.customer_id = o.customer_id GROUP BY 1
), g AS (SELECT n_orders, count(*) AS persons, sum(count(*)) OVER () AS t FROM p GROUP BY 1)
SELECT n_orders, persons, ((2 * persons * 10000 + t) // (2 * t)) / 100 AS pct_persons FROM g ORDER BY 1
