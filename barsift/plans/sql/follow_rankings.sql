WITH b AS MATERIALIZED ({{bars}}),
ends AS (SELECT row_number() OVER (ORDER BY max(trade_date)) AS request_id, max(trade_date) AS as_of FROM b GROUP BY date_trunc('month', trade_date)),
screen_requests AS (SELECT request_id, as_of, 4.0 AS max_volatility, 25.0 AS max_pe, 5 AS top_k FROM ends),
priced AS (SELECT ticker, trade_date, close FROM b WHERE close > 0),
held AS (SELECT p.request_id + 1 AS request_id, p.ticker, p.rank, p.as_of AS since, e.as_of AS until
         FROM ({{passing}}) p LEFT JOIN ends e ON e.request_id = p.request_id + 1),
gains AS (SELECT h.request_id, h.rank, coalesce((y.close - x.close) / x.close, 0) AS gain
          FROM held h ASOF LEFT JOIN priced x ON x.ticker = h.ticker AND x.trade_date <= h.since
          ASOF LEFT JOIN priced y ON y.ticker = h.ticker AND y.trade_date <= h.until),
means AS (SELECT e.request_id, e.as_of, (SELECT count(*) FROM held h WHERE h.request_id = e.request_id + 1 AND h.rank <= 5) AS n_ranked,
                 CASE WHEN e.request_id > 1 THEN coalesce(avg(gain) FILTER (WHERE rank <= 5), 0) END AS period_return,
                 CASE WHEN e.request_id > 1 THEN coalesce(avg(gain), 0) END AS pool_return
          FROM ends e LEFT JOIN gains g ON g.request_id = e.request_id GROUP BY e.request_id, e.as_of)
SELECT as_of AS month_end, n_ranked, period_return, product(1 + coalesce(period_return, 0)) OVER (ORDER BY as_of) AS value,
       pool_return, product(1 + coalesce(pool_return, 0)) OVER (ORDER BY as_of) AS pool_value
FROM means
