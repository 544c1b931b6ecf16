WITH r AS (SELECT symbol, name, price_earning_ratio AS pe FROM asset_records),
both_sides AS (
  SELECT coalesce(r.symbol, f.ticker) AS ticker, r.name, r.pe AS pe_ratio, f.asset_return, f.volatility,
         CASE WHEN f.ticker IS NOT NULL AND r.symbol IS NULL THEN 'no_record'
              WHEN r.pe IS NULL OR isnan(r.pe) OR r.pe <= 0 THEN 'pe_unusable'
              WHEN f.ticker IS NULL THEN 'no_prices'
              WHEN r.pe > 25 THEN 'pe_above_ceiling'
              WHEN f.volatility IS NULL OR isnan(f.volatility) THEN 'volatility_undefined'
              WHEN f.volatility > 4 THEN 'volatility_above_ceiling' END AS reason
  FROM ({{features}}) f FULL JOIN r ON f.ticker = r.symbol
), placed AS (
  SELECT *, row_number() OVER (PARTITION BY reason ORDER BY asset_return DESC NULLS LAST, ticker NULLS LAST,
                               name NULLS LAST, pe_ratio NULLS LAST) AS place FROM both_sides)
SELECT ticker, name, pe_ratio, asset_return, volatility,
       coalesce(reason, CASE WHEN place <= 5 THEN 'ranked' ELSE 'outranked' END) AS decision,
       CASE WHEN reason IS NULL AND place <= 5 THEN CAST(place AS INTEGER) END AS rank
FROM placed
