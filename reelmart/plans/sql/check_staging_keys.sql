SELECT *, row_count = distinct_keys AS passed
FROM (
    SELECT 'movies', 'title_id', count(*), count(DISTINCT title_id) FROM movies
    UNION ALL SELECT 'people', 'name_id', count(*), count(DISTINCT name_id) FROM people
    UNION ALL SELECT 'ratings', 'title_id', count(*), count(DISTINCT title_id) FROM ratings
) checks (table_name, key_column, row_count, distinct_keys)
