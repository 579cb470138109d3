SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month, count(*) AS n
FROM c_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1 ORDER BY 1
