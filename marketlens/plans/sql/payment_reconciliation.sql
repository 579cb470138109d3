WITH b AS (
  SELECT order_id, sum(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS billed FROM c_lines GROUP BY 1
), p AS (
  SELECT order_id, sum(CAST(payment_value AS DECIMAL(18,2))) AS paid FROM c_payments GROUP BY 1
), both_sides AS (
  SELECT order_id, coalesce(billed, 0) AS billed, coalesce(paid, 0) AS paid FROM b FULL JOIN p USING (order_id)
)
SELECT order_id, CAST(billed AS DOUBLE) AS billed, CAST(paid AS DOUBLE) AS paid, CAST(paid - billed AS DOUBLE) AS difference
FROM both_sides WHERE billed <> paid ORDER BY order_id
