WITH films AS (SELECT DISTINCT * EXCLUDE (exported_at, line_id) FROM delivered_movies),
earning AS (SELECT * FROM films WHERE usa_gross_income IS NOT NULL AND worlwide_gross_income IS NOT NULL),
roles AS (SELECT * FROM delivered_credits WHERE category IN ('actor', 'director', 'writer')),
credited AS (SELECT category, title_id, birth_year, death_year FROM roles JOIN delivered_people USING (name_id)),
ids (layer, table_name, id) AS (
    SELECT 'staging', 'movies', title_id FROM delivered_movies
    UNION ALL SELECT 'staging', 'people', name_id FROM delivered_people
    UNION ALL SELECT 'staging', 'ratings', title_id FROM delivered_ratings
    UNION ALL SELECT 'staging', 'title_principals', title_id FROM delivered_credits
    UNION ALL SELECT 'modeled', 'movies', title_id FROM films
    UNION ALL SELECT 'modeled', unnest(['movies_clean', 'movies_geo']), title_id FROM earning
    UNION ALL SELECT 'modeled', 'ratings', title_id
        FROM (SELECT DISTINCT * EXCLUDE (exported_at, line_id) FROM delivered_ratings)
    UNION ALL SELECT 'modeled', category || '_movie', title_id FROM roles
    UNION ALL SELECT 'modeled', category || 's', title_id FROM credited
    UNION ALL SELECT 'modeled', category || 's_clean', title_id
        FROM credited WHERE birth_year IS NOT NULL AND death_year IS NOT NULL
),
written (layer, table_name) AS (
    SELECT 'staging', unnest(['movies', 'people', 'ratings', 'title_principals'])
    UNION ALL SELECT 'modeled', unnest([
        'movies', 'movies_clean', 'movies_geo', 'ratings', 'actor_movie', 'director_movie', 'writer_movie',
        'actors', 'directors', 'writers', 'actors_clean', 'directors_clean', 'writers_clean'
    ])
)
SELECT w.layer, w.table_name, count(i.layer) AS row_count, count(DISTINCT id) AS id_count
FROM written w LEFT JOIN ids i ON (w.layer, w.table_name) = (i.layer, i.table_name)
GROUP BY ALL
