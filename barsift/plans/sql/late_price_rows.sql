SELECT ticker, trade_date, received_at, source_file, line_no,
       CAST(CAST(timezone('UTC', received_at) AS DATE) - trade_date AS INTEGER) AS days_late
FROM ({{parsed}}) p
WHERE CAST(timezone('UTC', received_at) AS DATE) - trade_date >= 2
