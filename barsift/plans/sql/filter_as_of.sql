SELECT * FROM ({{bars}}) b WHERE trade_date <= DATE '2020-04-01'
