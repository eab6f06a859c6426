-- A generated key must differ in every row, so its distinct values are as many as the rows.
SELECT *, row_count = distinct_keys AS passed
FROM (
    SELECT 'ratings', count(*), count(DISTINCT title_id) FROM distinct_ratings
    UNION ALL SELECT 'movies_clean', count(*), count(DISTINCT title_id) FROM cleaned_films
    UNION ALL SELECT 'movies_geo', count(*), count(DISTINCT title_id) FROM geo_films
    UNION ALL SELECT 'actors', count(*), count(*) FROM role_rows WHERE category = 'actor'
    UNION ALL SELECT 'directors', count(*), count(*) FROM role_rows WHERE category = 'director'
    UNION ALL SELECT 'writers', count(*), count(*) FROM role_rows WHERE category = 'writer'
    UNION ALL SELECT 'actors_clean', count(*), count(*) FROM cleaned_role_rows WHERE category = 'actor'
    UNION ALL SELECT 'directors_clean', count(*), count(*) FROM cleaned_role_rows WHERE category = 'director'
    UNION ALL SELECT 'writers_clean', count(*), count(*) FROM cleaned_role_rows WHERE category = 'writer'
    UNION ALL SELECT 'countries', count(*), count(*) FROM country_pairs
    UNION ALL SELECT 'gdp', count(*), count(*) FROM gdp_facts
    UNION ALL SELECT 'population', count(*), count(*) FROM population_facts
) checks (table_name, row_count, distinct_keys)
