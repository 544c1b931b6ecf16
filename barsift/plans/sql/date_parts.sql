SELECT ticker, trade_date, CAST(year(trade_date) AS SMALLINT) AS year, CAST(month(trade_date) AS SMALLINT) AS month,
       CAST(day(trade_date) AS SMALLINT) AS day
FROM ({{bars}}) b
