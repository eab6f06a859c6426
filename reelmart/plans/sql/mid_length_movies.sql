SELECT * FROM movies WHERE duration > 70 AND duration < 120
