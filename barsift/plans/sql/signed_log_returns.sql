SELECT ticker, trade_date, CASE WHEN r > 0 THEN ln(r) WHEN r < 0 THEN -ln(-r) WHEN r = 0 THEN 0.0 END AS signed_log
FROM (SELECT ticker, trade_date, prev, (close - prev) / nullif(prev, 0) AS r
      FROM (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM ({{bars}}) b) s) t
WHERE prev IS NOT NULL
