CASE WHEN regexp_full_match(trade_date, '(?s)([0-9]+)-([0-9]+)-([0-9]+)(-.*)?') THEN
  timezone('Europe/London', CAST(try(make_date(
    CAST(try_cast(regexp_extract(trade_date, '^([0-9]+)-([0-9]+)-([0-9]+)', 1) AS INTEGER) AS BIGINT),
    CAST(try_cast(regexp_extract(trade_date, '^([0-9]+)-([0-9]+)-([0-9]+)', 2) AS INTEGER) AS BIGINT),
    CAST(try_cast(regexp_extract(trade_date, '^([0-9]+)-([0-9]+)-([0-9]+)', 3) AS INTEGER) AS BIGINT))) AS TIMESTAMP))
END
