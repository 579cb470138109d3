WITH j AS (
  SELECT c.category, r.review_score AS s
  FROM c_lines l JOIN c_categories c ON l.product_id = c.product_id
  JOIN c_orders o ON l.order_id = o.order_id
  JOIN c_reviews r ON o.order_id = r.order_id
), g AS (
  SELECT category, count(*) AS n, CAST(sum(s) AS HUGEINT) * 100 AS ss, count(s) AS sn,
         count(*) FILTER (WHERE s = 5) AS n5, count(*) FILTER (WHERE s >= 4) AS np, count(*) FILTER (WHERE s <= 2) AS nn
  FROM j GROUP BY 1 HAVING count(*) > 100
), o AS (
  SELECT category, n AS review_count,
         CASE WHEN sn > 0 THEN sign(ss) * ((2 * abs(ss) + sn) // (2 * sn)) / 100 END AS avg_score,
         ((2 * n5 * 1000 + n) // (2 * n)) / 10 AS pct_5star,
         ((2 * np * 1000 + n) // (2 * n)) / 10 AS pct_positive,
         ((2 * nn * 1000 + n) // (2 * n)) / 10 AS pct_negative
  FROM g
)
SELECT * FROM o ORDER BY avg_score DESC NULLS LAST, category LIMIT 20
