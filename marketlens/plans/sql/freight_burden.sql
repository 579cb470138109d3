WITH g AS (
  SELECT c.category, count(l.order_item_id) AS items_sold, count(*) AS n,
         sum(CAST(l.price AS DECIMAL(18,2))) AS rev, sum(CAST(l.freight_value AS DECIMAL(18,2))) AS fr
  FROM c_lines l JOIN c_categories c ON l.product_id = c.product_id
  GROUP BY 1 HAVING count(*) > 30
), r AS (
  SELECT *, CASE WHEN rev <> 0 THEN CAST(fr * 100 AS DOUBLE) / CAST(rev * 100 AS DOUBLE) END AS ratio FROM g
)
SELECT category, items_sold, CAST(rev AS DOUBLE) AS total_revenue, CAST(fr AS DOUBLE) AS total_freight,
       CASE WHEN rev <> 0 THEN sign(fr) * sign(rev) * ((2 * abs(CAST(fr * 100 AS HUGEINT)) * 10000 + abs(CAST(rev * 100 AS HUGEINT))) // (2 * abs(CAST(rev * 100 AS HUGEINT)))) / 100 END AS freight_pct,
       CAST(rank() OVER (ORDER BY ratio DESC NULLS LAST) AS BIGINT) AS freight_burden_rank
FROM r
ORDER BY freight_pct DESC NULLS LAST, freight_burden_rank, category
LIMIT 15
