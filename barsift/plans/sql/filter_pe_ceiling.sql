SELECT CAST(row_number() OVER (ORDER BY asset_return DESC NULLS LAST, ticker ASC NULLS LAST, name ASC NULLS LAST, pe_ratio ASC NULLS LAST) AS INTEGER) AS rank,
       ticker, name, industry, sector, asset_return, volatility, pe_ratio
FROM ({{candidates}}) c
WHERE pe_ratio <= 25
ORDER BY rank

