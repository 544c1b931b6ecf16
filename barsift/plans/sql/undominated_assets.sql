WITH c AS (SELECT * FROM ({{candidates}}) x WHERE n_bars >= 6 AND asset_return IS NOT NULL AND volatility IS NOT NULL)
SELECT ticker, name, industry, sector, asset_return, volatility, pe_ratio
FROM c
WHERE NOT EXISTS (SELECT 1 FROM c o
                  WHERE o.asset_return >= c.asset_return AND o.volatility <= c.volatility AND o.pe_ratio <= c.pe_ratio
                    AND (o.asset_return > c.asset_return OR o.volatility < c.volatility OR o.pe_ratio < c.pe_ratio))
