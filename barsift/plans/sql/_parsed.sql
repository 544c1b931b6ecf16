SELECT ticker, trade_date, open, high, low, close, adj_close, volume, received_at, source_file, line_no
FROM ({{typed}}) t
WHERE NOT has_null AND trade_date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL
  AND close IS NOT NULL AND adj_close IS NOT NULL AND volume IS NOT NULL
