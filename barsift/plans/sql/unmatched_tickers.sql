SELECT ticker, 'no_metadata' AS side, count(*) AS n_rows FROM ({{bars}}) b
WHERE ticker NOT IN (SELECT ticker FROM ({{assets}}) a WHERE ticker IS NOT NULL) GROUP BY ticker
UNION ALL
SELECT ticker, 'no_prices' AS side, count(*) AS n_rows FROM ({{assets}}) a
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM ({{bars}}) b) GROUP BY ticker
