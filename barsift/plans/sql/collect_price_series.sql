SELECT ticker, count(*) AS n_bars, list(close ORDER BY trade_date) AS closes FROM ({{bars}}) b GROUP BY ticker
