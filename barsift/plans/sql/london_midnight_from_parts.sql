SELECT ticker, trade_date, timezone('Europe/London', CAST(trade_date AS TIMESTAMP)) AS day_start FROM ({{bars}}) b
