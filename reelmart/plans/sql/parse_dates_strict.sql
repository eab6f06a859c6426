SELECT
    *,
    CASE WHEN regexp_full_match(raw_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND raw_text >= '0001'
        THEN TRY_CAST(raw_text AS DATE) END AS parsed
FROM (
    SELECT 'date_published' AS column_name, title_id AS id, date_published AS raw_text FROM movies
    UNION ALL SELECT 'date_of_birth', name_id, date_of_birth FROM people
    UNION ALL SELECT 'date_of_death', name_id, date_of_death FROM people
)
WHERE raw_text IS NOT NULL
