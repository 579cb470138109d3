SELECT strftime(o.order_purchase_timestamp, '%Y-%m') AS month,
       count(DISTINCT o.order_id) AS total_orders,
       CAST(sum(CAST(l.price AS DECIMAL(18,2))) AS DOUBLE) AS product_revenue,
       CAST(sum(CAST(l.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS freight_revenue,
       CAST(sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS DOUBLE) AS gross_revenue
FROM c_orders o JOIN c_lines l ON o.order_id = l.order_id
WHERE o.order_status NOT IN ('canceled', 'unavailable')
GROUP BY 1
ORDER BY 1 NULLS FIRST
