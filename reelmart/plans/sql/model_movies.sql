SELECT * FROM distinct_movies
