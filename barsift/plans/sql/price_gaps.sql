WITH b AS ({{bars}}), days AS (SELECT DISTINCT trade_date AS day FROM b),
pairs AS (SELECT ticker, trade_date AS last_bar, lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS next_bar FROM b)
SELECT ticker, last_bar, next_bar, count(*) AS missing_days
FROM pairs JOIN days ON day > last_bar AND day < next_bar
GROUP BY ALL
