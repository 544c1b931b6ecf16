SELECT price_rows.ticker AS ticker,
       price_rows.trade_date AS raw_trade_date, price_rows.open AS raw_open, price_rows.high AS raw_high,
       price_rows.low AS raw_low, price_rows.close AS raw_close, price_rows.adj_close AS raw_adj_close,
       price_rows.volume AS raw_volume,
       CASE WHEN regexp_full_match(price_rows.trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(price_rows.trade_date AS DATE) END AS trade_date,
       CASE WHEN regexp_full_match(price_rows.open, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(price_rows.open, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) THEN try_cast(trim(price_rows.open, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS open,
       CASE WHEN regexp_full_match(price_rows.high, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(price_rows.high, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) THEN try_cast(trim(price_rows.high, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS high,
       CASE WHEN regexp_full_match(price_rows.low, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(price_rows.low, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) THEN try_cast(trim(price_rows.low, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS low,
       CASE WHEN regexp_full_match(price_rows.close, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(price_rows.close, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) THEN try_cast(trim(price_rows.close, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS close,
       CASE WHEN regexp_full_match(price_rows.adj_close, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(price_rows.adj_close, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) THEN try_cast(trim(price_rows.adj_close, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS adj_close,
       CASE WHEN regexp_full_match(price_rows.volume, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*') AND isfinite(try_cast(trim(price_rows.volume, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE)) THEN try_cast(trim(price_rows.volume, chr(32) || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS volume,
       (price_rows.trade_date IS NULL OR price_rows.open IS NULL OR price_rows.high IS NULL OR price_rows.low IS NULL
        OR price_rows.close IS NULL OR price_rows.adj_close IS NULL OR price_rows.volume IS NULL OR price_rows.ticker IS NULL) AS has_null,
       received_at, source_file, line_no
FROM price_rows
