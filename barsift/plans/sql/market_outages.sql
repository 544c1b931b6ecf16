WITH b AS ({{bars}}), days AS (SELECT DISTINCT trade_date AS day FROM b),
spans AS (SELECT ticker, min(trade_date) AS first, max(trade_date) AS last FROM b GROUP BY ticker),
counts AS (SELECT day, count(*) AS listed, count(*) - (SELECT count(*) FROM b WHERE trade_date = day) AS absent
           FROM days JOIN spans ON day BETWEEN first AND last GROUP BY day),
runs AS (SELECT *, row_number() OVER (ORDER BY day) - row_number() OVER (PARTITION BY listed, absent ORDER BY day) AS run FROM counts)
SELECT min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, listed AS n_listed, absent AS n_absent
FROM runs GROUP BY run, listed, absent
