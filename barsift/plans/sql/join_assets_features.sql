SELECT * FROM ({{candidates}}) c
