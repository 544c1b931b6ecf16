SELECT source_file, line_no, trade_date, {{lenient_day_start}} AS from_text,
       CASE WHEN regexp_full_match(trade_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(trade_date AS DATE) IS NOT NULL
            THEN timezone('Europe/London', CAST(try_cast(trade_date AS DATE) AS TIMESTAMP)) END AS from_parts
FROM price_rows
