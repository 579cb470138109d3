SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS co_purchase_count
FROM c_lines a JOIN c_lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2
ORDER BY 3 DESC, 1, 2
LIMIT 15
