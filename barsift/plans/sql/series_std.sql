SELECT ticker, count(*) AS n_bars, stddev_pop(close) AS close_std FROM ({{bars}}) b GROUP BY ticker
