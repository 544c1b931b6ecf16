SELECT symbol, count(*) AS n_records, count(DISTINCT name) AS n_names
FROM asset_records WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) >= 2
