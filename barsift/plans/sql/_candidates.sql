SELECT f.ticker, a.name, a.industry, a.sector, a.pe_ratio, a.growth, f.n_bars, f.asset_return, f.volatility
FROM ({{features}}) f JOIN ({{assets}}) a ON f.ticker = a.ticker
