WITH s AS (
  SELECT se.seller_id, se.seller_state, count(DISTINCT o.order_id) AS orders_fulfilled,
         sum(CAST(l.price AS DECIMAL(18,2))) AS rev,
         CAST(sum(r.review_score) AS HUGEINT) * 100 AS ss, count(r.review_score) AS sn
  FROM c_sellers se JOIN c_lines l ON se.seller_id = l.seller_id
  JOIN c_orders o ON l.order_id = o.order_id AND o.order_status = 'delivered'
  LEFT JOIN c_reviews r ON o.order_id = r.order_id
  GROUP BY 1, 2
)
SELECT seller_id, seller_state, orders_fulfilled, CAST(rev AS DOUBLE) AS total_revenue,
       CASE WHEN sn > 0 THEN sign(ss) * ((2 * abs(ss) + sn) // (2 * sn)) / 100 END AS avg_review_score,
       CAST(dense_rank() OVER (ORDER BY rev DESC) AS BIGINT) AS revenue_rank
FROM s
ORDER BY revenue_rank, seller_id, seller_state
LIMIT 20
