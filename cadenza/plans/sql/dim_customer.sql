SELECT * FROM dc
