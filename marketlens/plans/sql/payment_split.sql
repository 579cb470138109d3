WITH g AS (
  SELECT payment_type, count(*) AS txn_count, sum(CAST(payment_value AS DECIMAL(18,2))) AS v,
         count(payment_value) AS nv, CAST(sum(payment_installments) AS HUGEINT) AS si, count(payment_installments) AS ni
  FROM c_payments GROUP BY 1
), t AS (
  SELECT *, sum(txn_count) OVER () AS all_t, sum(v) OVER () AS all_v FROM g
)
SELECT payment_type, txn_count, CAST(v AS DOUBLE) AS total_value,
       sign(v) * ((2 * abs(CAST(v * 100 AS HUGEINT)) * 100 + nv * 100) // (2 * nv * 100)) / 100 AS avg_ticket,
       sign(si) * ((2 * abs(si * 10) + ni) // (2 * ni)) / 10 AS avg_installments,
       ((2 * txn_count * 10000 + all_t) // (2 * all_t)) / 100 AS pct_of_txns,
       sign(v) * ((2 * abs(CAST(v * 100 AS HUGEINT)) * 10000 + CAST(all_v * 100 AS HUGEINT)) // (2 * CAST(all_v * 100 AS HUGEINT))) / 100 AS pct_of_revenue
FROM t
ORDER BY v DESC, payment_type NULLS LAST
