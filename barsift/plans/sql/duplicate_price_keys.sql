SELECT ticker, trade_date, count(*) AS n_lines, count(DISTINCT close) AS n_closes,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM (SELECT DISTINCT * FROM ({{parsed}}) p) d
GROUP BY ticker, trade_date HAVING count(*) >= 2
