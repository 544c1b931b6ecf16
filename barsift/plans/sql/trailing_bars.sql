SELECT ticker, trade_date, close, CAST(bars_back AS INTEGER) AS bars_back
FROM (SELECT ticker, trade_date, close, row_number() OVER (PARTITION BY ticker ORDER BY trade_date DESC) AS bars_back
      FROM ({{bars}}) b WHERE trade_date <= DATE '2020-04-01') t
WHERE bars_back <= 251
