SELECT * FROM ({{parsed}}) p
