SELECT ticker, trade_date, close - coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), close) AS close_diff
FROM ({{bars}}) b
