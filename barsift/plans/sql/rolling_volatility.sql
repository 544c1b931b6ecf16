SELECT ticker, trade_date, CAST(least(rn, 251) AS INTEGER) AS window_bars,
       CASE WHEN least(rn, 251) < 2 THEN 0.0
            WHEN sum(zero) OVER f > 0 THEN NULL
            ELSE stddev_pop(g) OVER f END AS volatility
FROM (SELECT ticker, trade_date, rn, CASE WHEN prev = 0 THEN 1 ELSE 0 END AS zero,
             CASE WHEN r > 0 THEN ln(r) WHEN r < 0 THEN -ln(-r) WHEN r = 0 THEN 0.0 END AS g
      FROM (SELECT ticker, trade_date, row_number() OVER w AS rn, lag(close) OVER w AS prev,
                   (close - lag(close) OVER w) / nullif(lag(close) OVER w, 0) AS r
            FROM ({{bars}}) b WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)) s) t
WINDOW f AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
