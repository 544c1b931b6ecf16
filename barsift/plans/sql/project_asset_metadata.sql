SELECT symbol AS ticker, isin, figi, name, description, industry, sector,
       coalesce(price_earning_ratio, 0.0) AS pe_ratio, coalesce(growth, 0.0) AS growth
FROM asset_records
