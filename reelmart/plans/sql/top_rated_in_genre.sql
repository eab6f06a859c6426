SELECT * FROM distinct_movies JOIN packed_ratings USING (title_id) WHERE genre = 'Horror' AND mean_vote > 8
