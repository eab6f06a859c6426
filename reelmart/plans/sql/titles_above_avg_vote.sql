SELECT title_id, title, avg_votes
FROM cleaned_films
WHERE avg_votes > (SELECT avg(mean_vote) FROM distinct_ratings) + 1e-9
