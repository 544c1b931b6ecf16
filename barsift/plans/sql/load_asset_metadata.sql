SELECT * FROM ({{assets}}) a
