WITH
pairs AS (SELECT v AS max_volatility, r AS max_pe FROM unnest([3.0, 3.5, 4.0, 4.5, 5.0]::DOUBLE[]) a(v), unnest([15.0, 25.0, 40.0]::DOUBLE[]) b(r)),
numbered AS MATERIALIZED (SELECT ticker, trade_date, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date) AS n FROM ({{bars}}) b),
rated AS MATERIALIZED (
  SELECT s.as_of, f.ticker, a.name, a.pe_ratio, f.asset_return, f.volatility
  FROM ({{request_features}}) f JOIN (SELECT as_of, min(request_id) AS request_id FROM screen_requests GROUP BY as_of) s USING (request_id)
  JOIN ({{assets}}) a ON a.ticker = f.ticker),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, max_volatility, max_pe ORDER BY asset_return DESC NULLS LAST, ticker, name NULLS LAST, pe_ratio) AS rank
  FROM rated JOIN pairs ON volatility <= max_volatility AND pe_ratio <= max_pe),
picks AS (
  SELECT p.max_volatility, p.max_pe, (later.close - base.close) / nullif(base.close, 0) AS gain
  FROM (SELECT * FROM placed WHERE rank <= 5) p
  ASOF JOIN numbered base ON base.ticker = p.ticker AND base.trade_date <= p.as_of
  LEFT JOIN numbered later ON later.ticker = p.ticker AND later.n = base.n + 5)
SELECT c.max_volatility, c.max_pe, count(p.max_pe) AS n_picks, count(gain) AS n_measured, avg(gain) AS mean_return,
       avg(CASE WHEN gain > 0 THEN 1.0 WHEN gain IS NOT NULL THEN 0.0 END) AS win_share
FROM pairs c LEFT JOIN picks p USING (max_volatility, max_pe) GROUP BY ALL
