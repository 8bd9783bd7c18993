SELECT * FROM elapsed
