SELECT * FROM reach
