SELECT symbol, name, price_earning_ratio,
       CASE WHEN price_earning_ratio IS NULL THEN 'pe_null'
            WHEN isnan(price_earning_ratio) THEN 'pe_nan' ELSE 'pe_not_positive' END AS reason
FROM asset_records
WHERE price_earning_ratio IS NULL OR isnan(price_earning_ratio) OR price_earning_ratio <= 0
