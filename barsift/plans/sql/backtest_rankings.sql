SELECT request_id, rank, ticker, name, industry, sector, asset_return, volatility, pe_ratio
FROM ({{passing}}) p
WHERE rank <= top_k
