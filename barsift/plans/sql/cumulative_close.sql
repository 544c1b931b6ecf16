SELECT ticker, trade_date,
       sum(close) OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_close
FROM ({{bars}}) b
