WITH r AS (SELECT DISTINCT ON (review_id, order_id) review_id, order_id, review_score FROM c_reviews WHERE review_score IS NOT NULL),
rating AS (
  SELECT DISTINCT l.seller_id, c.category, r.review_id, r.order_id, r.review_score
  FROM r JOIN c_lines l ON l.order_id = r.order_id JOIN c_categories c ON c.product_id = l.product_id
), pair AS (SELECT DISTINCT seller_id, category FROM rating),
peer AS (
  SELECT p.seller_id, p.category, avg(o.review_score) AS peer
  FROM pair p JOIN rating o ON o.category = p.category AND o.seller_id <> p.seller_id GROUP BY 1, 2
), revenue AS (SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18,2))) AS DOUBLE) AS revenue FROM c_lines GROUP BY 1)
SELECT seller_id, count(*) AS ratings, avg(review_score) AS avg_score, avg(peer) AS peer_score, 100 * avg(review_score) / avg(peer) AS pct_of_peers, any_value(revenue) AS revenue
FROM rating JOIN peer USING (seller_id, category) JOIN revenue USING (seller_id)
GROUP BY 1 ORDER BY revenue DESC, seller_id
