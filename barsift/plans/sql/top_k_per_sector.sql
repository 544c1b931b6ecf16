SELECT sector, sector_rank, ticker, name, industry, asset_return, volatility, pe_ratio
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY sector ORDER BY asset_return DESC NULLS LAST, ticker ASC NULLS LAST, name ASC NULLS LAST, pe_ratio ASC NULLS LAST) AS INTEGER) AS sector_rank
      FROM ({{candidates}}) c WHERE pe_ratio <= 25 AND volatility <= 4) x
WHERE sector_rank <= 5
