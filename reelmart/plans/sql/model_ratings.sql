SELECT * FROM distinct_ratings
