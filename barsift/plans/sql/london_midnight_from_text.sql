SELECT source_file, line_no, trade_date, {{lenient_day_start}} AS day_start FROM price_rows
