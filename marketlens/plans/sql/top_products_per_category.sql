WITH p AS (
  SELECT c.category, l.product_id, sum(CAST(l.price AS DECIMAL(18,2))) AS revenue, count(*) AS units
  FROM c_lines l JOIN c_categories c ON l.product_id = c.product_id
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS product_rank FROM p
)
SELECT category, CAST(product_rank AS INTEGER) AS product_rank, product_id, units, CAST(revenue AS DOUBLE) AS revenue
FROM r WHERE product_rank <= 5 ORDER BY category, product_rank
