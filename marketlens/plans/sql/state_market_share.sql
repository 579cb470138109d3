WITH g AS (
  SELECT b.customer_state, count(DISTINCT o.order_id) AS orders,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS rev
  FROM c_orders o JOIN c_buyers b ON o.customer_id = b.customer_id JOIN c_lines l ON o.order_id = l.order_id
  GROUP BY 1
), w AS (
  SELECT *, sum(rev) OVER () AS total,
         sum(rev) OVER (ORDER BY rev DESC, customer_state ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM g
)
SELECT customer_state, orders, CAST(rev AS DOUBLE) AS revenue,
       sign(rev) * ((2 * abs(CAST(rev * 100 AS HUGEINT)) * 10000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 100 AS revenue_share_pct,
       sign(run) * ((2 * abs(CAST(run * 100 AS HUGEINT)) * 1000 + CAST(total * 100 AS HUGEINT)) // (2 * CAST(total * 100 AS HUGEINT))) / 10 AS cumulative_share_pct
FROM w
ORDER BY rev DESC, customer_state
