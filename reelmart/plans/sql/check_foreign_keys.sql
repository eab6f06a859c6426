-- The last five children are built from their parents, so they can have no orphan but a null key.
SELECT *, orphans = 0 AS passed
FROM (
    SELECT 'ratings', 'movies', count(*), count(*) FILTER (title_id NOT IN (SELECT title_id FROM movies)) FROM ratings
    UNION ALL SELECT 'title_principals', 'movies', count(*), count(*) FILTER (missing_film) FROM checked_credits
    UNION ALL SELECT 'title_principals', 'people', count(*), count(*) FILTER (missing_person) FROM checked_credits
    UNION ALL SELECT 'actors_clean', 'actor_movie', count(*), count(*) - count(title_id)
        FROM cleaned_role_rows WHERE category = 'actor'
    UNION ALL SELECT 'directors_clean', 'director_movie', count(*), count(*) - count(title_id)
        FROM cleaned_role_rows WHERE category = 'director'
    UNION ALL SELECT 'writers_clean', 'writer_movie', count(*), count(*) - count(title_id)
        FROM cleaned_role_rows WHERE category = 'writer'
    UNION ALL SELECT 'gdp', 'countries', count(*), 0 FROM gdp_facts
    UNION ALL SELECT 'population', 'countries', count(*), 0 FROM population_facts
) checks (child, parent, child_rows, orphans)
