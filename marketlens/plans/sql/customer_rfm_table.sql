WITH p AS (
  SELECT b.customer_unique_id, max(o.order_purchase_timestamp) AS last_purchase, count(DISTINCT o.order_id) AS frequency,
         sum(CAST(l.price AS DECIMAL(18,2)) + CAST(l.freight_value AS DECIMAL(18,2))) AS monetary
  FROM c_buyers b JOIN c_orders o ON b.customer_id = o.customer_id JOIN c_lines l ON o.order_id = l.order_id
  WHERE o.order_status = 'delivered'
  GROUP BY 1
), r AS (
  SELECT *, CAST(ntile(5) OVER (ORDER BY last_purchase DESC NULLS LAST, customer_unique_id) AS INTEGER) AS r_score,
         CAST(ntile(5) OVER (ORDER BY frequency, customer_unique_id) AS INTEGER) AS f_score,
         CAST(ntile(5) OVER (ORDER BY monetary, customer_unique_id) AS INTEGER) AS m_score
  FROM p
)
SELECT customer_unique_id, last_purchase, frequency, CAST(monetary AS DOUBLE) AS monetary, r_score, f_score, m_score
FROM r
ORDER BY customer_unique_id
