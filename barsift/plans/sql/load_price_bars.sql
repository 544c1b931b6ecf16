SELECT * FROM ({{bars}}) b
