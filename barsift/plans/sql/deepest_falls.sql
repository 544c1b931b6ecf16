WITH b AS (SELECT ticker, trade_date AS day, close, max(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS high
           FROM ({{bars}}) x WHERE close > 0),
low AS (SELECT ticker, min((close - high) / high) AS fall FROM b GROUP BY ticker),
trough AS (SELECT ticker, fall, min(day) AS day, arg_min(high, day) AS high
           FROM b JOIN low USING (ticker) WHERE (close - b.high) / b.high = fall GROUP BY ALL)
SELECT ticker, fall AS max_fall,
       CASE WHEN fall < 0 THEN (SELECT min(day) FROM b WHERE b.ticker = t.ticker AND close = t.high) END AS peak_date,
       CASE WHEN fall < 0 THEN day END AS trough_date,
       CASE WHEN fall < 0 THEN (SELECT min(day) FROM b WHERE b.ticker = t.ticker AND b.day > t.day AND close >= t.high) END AS recovery_date
FROM trough t
