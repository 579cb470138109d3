WITH h AS (
  SELECT order_id, min(order_delivered_carrier_date) AS handover FROM c_orders GROUP BY 1
), r AS (
  SELECT l.seller_id, h.handover,
    CASE WHEN regexp_full_match(l.shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(l.shipping_limit_date, 1, 4) <> '0000'
         THEN try_strptime(replace(l.shipping_limit_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS lim
  FROM c_lines l JOIN h ON l.order_id = h.order_id
  WHERE l.seller_id IS NOT NULL
), g AS (
  SELECT seller_id, count(*) AS dispatched_rows,
         count(*) FILTER (WHERE handover <= lim) AS on_time_rows,
         count(*) FILTER (WHERE handover > lim) AS late_rows,
         sum(CASE WHEN handover > lim THEN date_diff('microsecond', lim, handover) END) AS late_us
  FROM r WHERE handover IS NOT NULL AND lim IS NOT NULL
  GROUP BY 1
)
SELECT g.seller_id, s.seller_state, g.dispatched_rows, g.on_time_rows,
       ((2 * g.on_time_rows * 10000 + g.dispatched_rows) // (2 * g.dispatched_rows)) / 100 AS on_time_pct,
       CASE WHEN g.late_rows > 0
            THEN ((2 * g.late_us * 100 + g.late_rows * 3600000000) // (2 * g.late_rows * 3600000000)) / 100 END AS avg_delay_hours
FROM g LEFT JOIN c_sellers s ON g.seller_id = s.seller_id
ORDER BY 1
