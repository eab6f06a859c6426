-- The modeled films.
SELECT DISTINCT * FROM movies
