SELECT ticker, trade_date, (high + low + close) / 3 AS typical_price FROM ({{bars}}) b
