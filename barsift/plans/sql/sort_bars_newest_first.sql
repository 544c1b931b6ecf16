SELECT row_number() OVER (ORDER BY trade_date DESC, ticker ASC) AS position, ticker, trade_date, close FROM ({{bars}}) b
