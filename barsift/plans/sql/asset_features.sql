SELECT * FROM ({{features}}) f
