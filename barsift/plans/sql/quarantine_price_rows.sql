SELECT raw_trade_date AS trade_date, raw_open AS open, raw_high AS high, raw_low AS low, raw_close AS close,
       raw_adj_close AS adj_close, raw_volume AS volume, ticker, received_at, source_file, line_no,
       CASE WHEN has_null THEN 'null_field' WHEN trade_date IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason
FROM ({{typed}}) t
WHERE has_null OR trade_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
   OR close IS NULL OR adj_close IS NULL OR volume IS NULL
