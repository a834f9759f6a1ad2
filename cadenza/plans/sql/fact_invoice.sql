SELECT * FROM fi
