WITH r AS (
  SELECT CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(review_creation_date, 1, 4) <> '0000'
              THEN try_strptime(replace(review_creation_date, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS c,
         CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(review_answer_timestamp, 1, 4) <> '0000'
              THEN try_strptime(replace(review_answer_timestamp, 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS a
  FROM c_reviews
), g AS (
  SELECT strftime(c, '%Y-%m') AS month, count(*) AS reviews,
         CAST(sum(date_diff('microsecond', c, a)) AS HUGEINT) * 10 AS s, CAST(max(date_diff('microsecond', c, a)) AS HUGEINT) * 10 AS m
  FROM r WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY 1
)
SELECT month, reviews,
       sign(s) * ((2 * abs(s) + reviews * 3600000000) // (2 * reviews * 3600000000)) / 10 AS avg_hours,
       sign(m) * ((2 * abs(m) + 3600000000) // (2 * 3600000000)) / 10 AS max_hours
FROM g ORDER BY month
