SELECT ticker, trade_date,
       CASE WHEN row_number() OVER w <= 5 THEN 0.0 ELSE (close - lag(close, 5) OVER w) / nullif(lag(close, 5) OVER w, 0) END AS asset_return
FROM ({{bars}}) b
WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
