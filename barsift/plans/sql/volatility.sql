SELECT ticker, count(*) AS n_bars,
       CASE WHEN count(*) < 2 THEN 0.0
            WHEN count(*) FILTER (WHERE prev = 0) > 0 THEN NULL
            ELSE stddev_pop(CASE WHEN r > 0 THEN ln(r) WHEN r < 0 THEN -ln(-r) ELSE 0.0 END) FILTER (WHERE prev IS NOT NULL) END AS volatility
FROM (SELECT ticker, prev, (close - prev) / nullif(prev, 0) AS r
      FROM (SELECT ticker, close, lag(close) OVER (PARTITION BY ticker ORDER BY trade_date) AS prev FROM ({{bars}}) b) s) t
GROUP BY ticker
