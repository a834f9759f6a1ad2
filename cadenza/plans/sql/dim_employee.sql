SELECT * FROM de
