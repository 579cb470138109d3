WITH p AS (
  SELECT c.customer_unique_id AS person, o.order_id, min(o.order_purchase_timestamp) AS ts
  FROM c_orders o JOIN c_buyers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL AND o.order_status NOT IN ('canceled', 'unavailable')
    AND c.customer_unique_id IS NOT NULL
  GROUP BY 1, 2
), g AS (
  SELECT ts, lag(ts) OVER (PARTITION BY person ORDER BY ts, order_id) AS prev FROM p
), h AS (
  SELECT CAST(date_diff('microsecond', prev, ts) // 86400000000 AS INTEGER) AS gap_days, count(*) AS n_intervals
  FROM g WHERE prev IS NOT NULL GROUP BY 1
), t AS (
  SELECT gap_days, n_intervals, sum(n_intervals) OVER () AS total,
         sum(n_intervals) OVER (ORDER BY gap_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM h
)
SELECT gap_days, n_intervals,
       ((2 * n_intervals * 10000 + total) // (2 * total)) / 100 AS pct_intervals,
       ((2 * running * 10000 + total) // (2 * total)) / 100 AS cumulative_pct
FROM t
ORDER BY 1
