SELECT unnest(['movies_clean', 'movies_geo']) AS film_table, *, null_keys + orphans = 0 AS passed
FROM (
    SELECT
        role || '_movie' AS bridge,
        count(category) AS bridge_rows,
        count(category) - count(title_id) AS null_keys,
        count(title_id) FILTER (title_id NOT IN (SELECT title_id FROM cleaned_films)) AS orphans
    FROM (VALUES ('actor'), ('director'), ('writer')) roles (role) LEFT JOIN title_principals ON category = role
    GROUP BY role
)
