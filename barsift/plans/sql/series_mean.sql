SELECT ticker, count(*) AS n_bars, avg(close) AS close_mean FROM ({{bars}}) b GROUP BY ticker
