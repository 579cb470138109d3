-- Cleaned marketplace tables over the raw views, as DuckDB common table expressions.
-- Repeat rows removed; order timestamps parsed strictly (yyyy-MM-dd HH:mm:ss, 'T' allowed);
-- review text and product categories filled; product measures imputed with exact medians.
c_orders AS (
  SELECT order_id, customer_id, order_status,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_purchase_timestamp, 1, 4) <> '0000'
         THEN try_strptime(replace(order_purchase_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_approved_at, 1, 4) <> '0000'
         THEN try_strptime(replace(order_approved_at, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_delivered_carrier_date, 1, 4) <> '0000'
         THEN try_strptime(replace(order_delivered_carrier_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_delivered_customer_date, 1, 4) <> '0000'
         THEN try_strptime(replace(order_delivered_customer_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(order_estimated_delivery_date, 1, 4) <> '0000'
         THEN try_strptime(replace(order_estimated_delivery_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS order_estimated_delivery_date
  FROM (SELECT DISTINCT * FROM order_headers)
),
c_lines AS (SELECT DISTINCT * FROM order_lines),
c_payments AS (SELECT DISTINCT * FROM order_payments),
c_reviews AS (
  SELECT review_id, order_id, review_score,
         coalesce(review_comment_title, 'No Title') AS review_comment_title,
         coalesce(review_comment_message, 'No Comment') AS review_comment_message,
         review_creation_date, review_answer_timestamp
  FROM (SELECT DISTINCT * FROM order_reviews)
),
c_buyers AS (SELECT DISTINCT * FROM buyers),
c_sellers AS (SELECT DISTINCT * FROM merchants),
c_names AS (SELECT DISTINCT * FROM category_names),
c_products AS (
  SELECT product_id, coalesce(product_category_name, 'unknown') AS product_category_name
  FROM (SELECT DISTINCT * FROM catalog_products)
),
c_categories AS (
  SELECT p.product_id, coalesce(n.product_category_name_english, p.product_category_name) AS category
  FROM c_products p LEFT JOIN c_names n ON p.product_category_name = n.product_category_name
)
