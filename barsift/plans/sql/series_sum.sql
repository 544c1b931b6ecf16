SELECT ticker, count(*) AS n_bars, sum(close) AS close_sum FROM ({{bars}}) b GROUP BY ticker
