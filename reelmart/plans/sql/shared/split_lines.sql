-- Every delivered line with its fields as the list f, which is null if the line's quoting is unsound.
SELECT
    *,
    CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
        nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] END AS f
FROM (
    SELECT 'movies_csv' AS source, * FROM movies_csv
    UNION ALL SELECT 'people_csv', * FROM people_csv
    UNION ALL SELECT 'ratings_csv', * FROM ratings_csv
    UNION ALL SELECT 'principals_csv', * FROM principals_csv
    UNION ALL SELECT file_name, * FROM indicators_csv WHERE file_name LIKE '%.csv'
)
