SELECT n_lines, n_products, count(*) AS n_orders
FROM (SELECT order_id, count(*) AS n_lines, count(DISTINCT product_id) AS n_products FROM c_lines GROUP BY 1)
GROUP BY 1, 2 ORDER BY 1, 2
