SELECT symbol AS ticker, isin, figi, name, description, industry, sector,
       price_earning_ratio AS pe_ratio, coalesce(growth, 0.0) AS growth
FROM asset_records
WHERE price_earning_ratio IS NOT NULL AND NOT isnan(price_earning_ratio) AND price_earning_ratio > 0
