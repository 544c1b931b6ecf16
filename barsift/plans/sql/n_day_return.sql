SELECT ticker, count(*) AS n_bars,
       CASE WHEN count(*) < 6 THEN 0.0
            ELSE (max(close) FILTER (WHERE back = 1) - max(close) FILTER (WHERE back = 6))
                 / nullif(max(close) FILTER (WHERE back = 6), 0) END AS asset_return
FROM (SELECT ticker, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS back FROM ({{bars}}) b) t
GROUP BY ticker
