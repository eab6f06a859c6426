SELECT * FROM people WHERE divorces IN (1, 2, 3)
