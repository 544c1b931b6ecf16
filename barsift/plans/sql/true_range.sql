SELECT ticker, trade_date, greatest(high - low, abs(high - pc), abs(low - pc)) AS true_range
FROM (SELECT ticker, trade_date, high, low,
             coalesce(lag(close) OVER (PARTITION BY ticker ORDER BY trade_date), close) AS pc FROM ({{bars}}) b) t
