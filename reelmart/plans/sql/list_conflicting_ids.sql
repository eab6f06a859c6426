SELECT table_name, id, column_name, count(*) AS versions
FROM (
    SELECT 'movies' AS table_name, title_id AS id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM movies)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (title_id))))
    UNION
    SELECT 'people' AS table_name, name_id AS id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM people)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (name_id))))
    UNION
    SELECT 'ratings' AS table_name, title_id AS id, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ratings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (title_id))))
)
GROUP BY ALL
HAVING count(*) > 1
