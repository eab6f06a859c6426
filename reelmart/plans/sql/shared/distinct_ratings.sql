-- The modeled ratings.
SELECT DISTINCT * FROM ratings
