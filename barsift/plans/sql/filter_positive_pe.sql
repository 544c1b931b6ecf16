SELECT symbol, name, sector, price_earning_ratio FROM asset_records
WHERE price_earning_ratio IS NOT NULL AND NOT isnan(price_earning_ratio) AND price_earning_ratio > 0
