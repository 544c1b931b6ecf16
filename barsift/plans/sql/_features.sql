SELECT ticker, count(*) AS n_bars,
       CASE WHEN count(*) < 6 THEN 0.0
            ELSE (max(px) FILTER (WHERE back = 1) - max(px) FILTER (WHERE back = 6))
                 / nullif(max(px) FILTER (WHERE back = 6), 0) END AS asset_return,
       CASE WHEN least(count(*), 251) < 2 THEN 0.0
            WHEN count(*) FILTER (WHERE back <= 250 AND prev = 0) > 0 THEN NULL
            ELSE stddev_pop(CASE WHEN r > 0 THEN ln(r) WHEN r < 0 THEN -ln(-r) ELSE 0.0 END)
                 FILTER (WHERE back <= 250 AND prev IS NOT NULL) END AS volatility
FROM (SELECT ticker, px, prev, back, (px - prev) / nullif(prev, 0) AS r
      FROM (SELECT ticker, close AS px,
                   lag(close) OVER (PARTITION BY ticker ORDER BY trade_date ASC) AS prev,
                   count(*) OVER (PARTITION BY ticker) - row_number() OVER (PARTITION BY ticker ORDER BY trade_date ASC) + 1 AS back
            FROM ({{bars}}) b WHERE trade_date <= DATE '2020-04-01') s) t
GROUP BY ticker
