WITH s AS (SELECT ticker AS spelling, 1 AS b, 0 AS r FROM ({{bars}}) x UNION ALL SELECT symbol, 0, 1 FROM asset_records WHERE symbol IS NOT NULL),
c AS (SELECT spelling, CAST(sum(b) AS BIGINT) AS n_bars, CAST(sum(r) AS BIGINT) AS n_records,
             translate(trim(spelling, E' \t\n\r'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS plain
      FROM s GROUP BY spelling)
SELECT spelling, first_value(spelling) OVER (PARTITION BY plain ORDER BY n_bars DESC, n_records DESC, spelling) AS main_spelling, n_bars, n_records
FROM c QUALIFY count(*) OVER (PARTITION BY plain) > 1
