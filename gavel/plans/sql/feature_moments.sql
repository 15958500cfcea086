SELECT * FROM moments
