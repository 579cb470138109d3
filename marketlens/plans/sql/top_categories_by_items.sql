SELECT n.product_category_name_english AS category, count(*) AS n
FROM c_lines l JOIN c_products p ON l.product_id = p.product_id
JOIN c_names n ON p.product_category_name = n.product_category_name
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
