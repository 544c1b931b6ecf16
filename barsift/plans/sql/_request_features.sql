WITH per_bar AS (
  SELECT ticker, trade_date, CAST(row_number() OVER w AS BIGINT) AS n_bars,
         CASE WHEN row_number() OVER w <= 5 THEN 0.0 ELSE (close - lag(close, 5) OVER w) / nullif(lag(close, 5) OVER w, 0) END AS asset_return,
         close, lag(close) OVER w AS prev
  FROM ({{bars}}) b WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
), vol AS (
  SELECT *, CASE WHEN least(n_bars, 251) < 2 THEN 0.0
                 WHEN sum(CASE WHEN prev = 0 THEN 1 ELSE 0 END) OVER f > 0 THEN NULL
                 ELSE stddev_pop(CASE WHEN (close - prev) / nullif(prev, 0) > 0 THEN ln((close - prev) / nullif(prev, 0))
                                      WHEN (close - prev) / nullif(prev, 0) < 0 THEN -ln(-(close - prev) / nullif(prev, 0))
                                      WHEN prev IS NOT NULL AND prev <> 0 THEN 0.0 END) OVER f END AS volatility
  FROM per_bar WINDOW f AS (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN 249 PRECEDING AND CURRENT ROW)
), req AS (SELECT request_id, as_of FROM screen_requests), tick AS (SELECT DISTINCT ticker FROM vol)
SELECT r.request_id, v.ticker, v.n_bars, v.asset_return, v.volatility
FROM req r CROSS JOIN tick t
ASOF JOIN vol v ON v.ticker = t.ticker AND v.trade_date <= r.as_of
