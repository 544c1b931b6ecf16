SELECT split_part(source_file, '/', 1) AS feed,
       CASE WHEN has_null THEN 'null_field' WHEN trade_date IS NULL THEN 'bad_date' ELSE 'bad_number' END AS reason,
       count(*) AS n_rejected, count(DISTINCT source_file) AS n_files
FROM ({{typed}}) t
WHERE has_null OR trade_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
   OR close IS NULL OR adj_close IS NULL OR volume IS NULL
GROUP BY 1, 2
