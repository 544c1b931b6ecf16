SELECT s.request_id, s.as_of, s.top_k, f.ticker, a.name, a.industry, a.sector, f.asset_return, f.volatility, a.pe_ratio,
       CAST(row_number() OVER (PARTITION BY s.request_id ORDER BY f.asset_return DESC NULLS LAST, f.ticker ASC NULLS LAST,
                               a.name ASC NULLS LAST, a.pe_ratio ASC NULLS LAST) AS INTEGER) AS rank
FROM ({{request_features}}) f JOIN ({{assets}}) a ON f.ticker = a.ticker JOIN screen_requests s ON s.request_id = f.request_id
WHERE a.pe_ratio <= s.max_pe AND f.volatility <= s.max_volatility
