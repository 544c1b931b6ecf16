SELECT sector, count(*) AS n_candidates,
       count(*) FILTER (WHERE pe_ratio <= 25) AS n_pass_pe,
       count(*) FILTER (WHERE pe_ratio <= 25 AND volatility <= 4) AS n_pass_both,
       max(asset_return) FILTER (WHERE pe_ratio <= 25 AND volatility <= 4) AS best_return
FROM ({{candidates}}) c
GROUP BY sector
