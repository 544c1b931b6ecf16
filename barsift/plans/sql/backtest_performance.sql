WITH numbered AS (SELECT ticker, trade_date, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM ({{bars}}) b),
pool AS (
  SELECT p.request_id, p.rank <= p.top_k AS picked, (later.close - base.close) / nullif(base.close, 0) AS gain
  FROM ({{passing}}) p
  ASOF JOIN numbered base ON base.ticker = p.ticker AND base.trade_date <= p.as_of
  LEFT JOIN numbered later ON later.ticker = p.ticker AND later.n = base.n + 5)
SELECT s.request_id, s.as_of, count(*) FILTER (WHERE picked) AS n_picks, count(gain) FILTER (WHERE picked) AS n_picks_measured,
       avg(gain) FILTER (WHERE picked) AS pick_return, count(picked) AS n_pool, count(gain) AS n_pool_measured, avg(gain) AS pool_return
FROM screen_requests s LEFT JOIN pool ON pool.request_id = s.request_id
GROUP BY ALL
