SELECT ticker, window_end, window_start, closes FROM (
  SELECT ticker, trade_date AS window_end, lag(trade_date, 4) OVER w AS window_start,
         list(close) OVER (w ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS closes, row_number() OVER w AS rn
  FROM ({{bars}}) b WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)) t
WHERE rn >= 5
