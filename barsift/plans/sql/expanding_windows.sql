SELECT ticker, trade_date, prefix_length, prefix_sum, prefix_mean FROM (
  SELECT ticker, trade_date,
         count(close) OVER p AS prefix_length, coalesce(sum(close) OVER p, 0.0) AS prefix_sum, avg(close) OVER p AS prefix_mean,
         lead(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) AS nxt
  FROM ({{bars}}) b
  WINDOW p AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) t
WHERE nxt IS NOT NULL
