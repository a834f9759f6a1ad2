SELECT * FROM dp
