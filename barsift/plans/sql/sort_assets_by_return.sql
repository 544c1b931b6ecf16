SELECT row_number() OVER (ORDER BY asset_return DESC NULLS LAST, ticker ASC NULLS LAST, name ASC NULLS LAST, pe_ratio ASC NULLS LAST) AS position, ticker, name, asset_return, volatility, pe_ratio
FROM ({{candidates}}) c
