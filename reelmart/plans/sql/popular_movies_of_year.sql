SELECT * FROM distinct_movies JOIN packed_ratings USING (title_id) WHERE year = 1965 AND total_votes > 3000
