WITH new_movies AS (
    SELECT * EXCLUDE (exported_at, line_id) FROM delivered_movies WHERE title_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY exported_at DESC, line_id DESC) = 1
),
new_ratings AS (
    SELECT * EXCLUDE (exported_at, line_id) FROM delivered_ratings WHERE title_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY exported_at DESC, line_id DESC) = 1
),
new_people AS (
    SELECT * EXCLUDE (exported_at, line_id) FROM delivered_people WHERE name_id NOTNULL
    QUALIFY row_number() OVER (PARTITION BY name_id ORDER BY exported_at DESC, line_id DESC) = 1
),
new_credits AS (
    SELECT * EXCLUDE (exported_at, line_id) FROM delivered_credits WHERE title_id NOTNULL AND ordering NOTNULL
    QUALIFY row_number() OVER (PARTITION BY title_id, ordering ORDER BY exported_at DESC, line_id DESC) = 1
),
films AS (
    SELECT false AS later, * FROM movies
    UNION SELECT true, * FROM (FROM new_movies UNION ALL FROM movies ANTI JOIN new_movies USING (title_id))
),
votes AS (
    SELECT false AS later, * FROM ratings
    UNION SELECT true, * FROM (FROM new_ratings UNION ALL FROM ratings ANTI JOIN new_ratings USING (title_id))
),
persons AS (
    SELECT false AS later, * FROM people
    UNION ALL SELECT true, * FROM (FROM new_people UNION ALL FROM people ANTI JOIN new_people USING (name_id))
),
credits AS (
    SELECT false AS later, * FROM title_principals
    UNION ALL SELECT true, *
    FROM (FROM new_credits UNION ALL FROM title_principals ANTI JOIN new_credits USING (title_id, ordering))
),
credited AS (FROM credits JOIN persons USING (later, name_id)),
table_rows (table_name, later, title_id) AS (
    SELECT 'movies', later, title_id FROM films
    UNION ALL SELECT unnest(['movies_clean', 'movies_geo']), later, title_id
        FROM films WHERE usa_gross_income NOTNULL AND worlwide_gross_income NOTNULL
    UNION ALL SELECT 'ratings', later, title_id FROM votes
    UNION ALL SELECT category || '_movie', later, title_id FROM credits
    UNION ALL SELECT category || 's', later, title_id FROM credited
    UNION ALL SELECT category || 's_clean', later, title_id
        FROM credited WHERE birth_year NOTNULL AND death_year NOTNULL
)
SELECT
    table_name, count(*) FILTER (NOT later) AS rows_before, count(*) FILTER (later) AS rows_after,
    count(DISTINCT title_id) FILTER (later) AS titles_after
FROM unnest([
    'movies', 'movies_clean', 'movies_geo', 'ratings', 'actor_movie', 'director_movie', 'writer_movie',
    'actors', 'directors', 'writers', 'actors_clean', 'directors_clean', 'writers_clean'
]) AS written (table_name)
LEFT JOIN table_rows USING (table_name)
GROUP BY table_name
