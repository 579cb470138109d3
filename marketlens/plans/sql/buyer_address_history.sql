WITH s AS (
  SELECT customer_unique_id AS person, order_purchase_timestamp AS ts, min(customer_zip_code_prefix) AS zip
  FROM c_orders JOIN c_buyers USING (customer_id) WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1, 2
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY person ORDER BY ts) - row_number() OVER (PARTITION BY person, zip ORDER BY ts) AS run FROM s
), periods AS (SELECT person, zip, run, min(ts) AS valid_from FROM runs GROUP BY ALL)
SELECT person AS customer_unique_id, zip AS customer_zip_code_prefix, valid_from, lead(valid_from) OVER (PARTITION BY person ORDER BY valid_from) AS valid_to
FROM periods ORDER BY person, valid_from
