SELECT category, items_sold, CAST(revenue AS DOUBLE) AS revenue,
       sign(pc) * ((2 * abs(pc) + np * 100) // (2 * np * 100)) / 100 AS avg_price,
       sign(fc) * ((2 * abs(fc) + nf * 100) // (2 * nf * 100)) / 100 AS avg_freight
FROM (
  SELECT c.category, count(l.order_item_id) AS items_sold,
         sum(CAST(l.price AS DECIMAL(18,2))) AS revenue,
         CAST(sum(CAST(l.price AS DECIMAL(18,2))) * 10000 AS HUGEINT) AS pc, count(l.price) AS np,
         CAST(sum(CAST(l.freight_value AS DECIMAL(18,2))) * 10000 AS HUGEINT) AS fc, count(l.freight_value) AS nf
  FROM c_lines l JOIN c_categories c ON l.product_id = c.product_id
  GROUP BY 1
)
ORDER BY revenue DESC, category
LIMIT 10
