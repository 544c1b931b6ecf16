SELECT ticker, trade_date, (close - prev) / nullif(prev, 0) AS daily_return
FROM (SELECT ticker, trade_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM ({{bars}}) b) t
WHERE prev IS NOT NULL
