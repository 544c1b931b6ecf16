SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, arg_min(open, trade_date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, trade_date) AS close,
       arg_max(adj_close, trade_date) AS adj_close, sum(volume) AS volume, count(*) AS n_bars
FROM ({{bars}}) b
GROUP BY ALL
