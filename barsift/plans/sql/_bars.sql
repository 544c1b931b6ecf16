SELECT ticker, trade_date, open, high, low, close, adj_close, volume, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY ticker, trade_date
                                   ORDER BY received_at DESC, source_file DESC, line_no DESC) AS pick
      FROM ({{parsed}}) p) x
WHERE pick = 1
