SELECT source_file, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines, count(*) - count(DISTINCT line_no) AS n_repeated,
       count(*) FILTER (WHERE has_null OR trade_date IS NULL OR open IS NULL OR high IS NULL OR low IS NULL
                        OR close IS NULL OR adj_close IS NULL OR volume IS NULL) AS n_invalid,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({{typed}}) t
GROUP BY source_file
