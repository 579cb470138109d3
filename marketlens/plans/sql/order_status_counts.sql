SELECT order_status, count(*) AS n FROM c_orders WHERE order_status IS NOT NULL GROUP BY 1 ORDER BY n DESC, order_status
