WITH cells (column_name, text, number) AS (
    SELECT 'date_published', date_published, NULL FROM movies
    UNION ALL SELECT 'budget', budget, NULL FROM movies
    UNION ALL SELECT 'usa_gross_income', usa_gross_income, NULL FROM movies
    UNION ALL SELECT 'worlwide_gross_income', worlwide_gross_income, NULL FROM movies
    UNION ALL SELECT 'date_of_birth', date_of_birth, NULL FROM people
    UNION ALL SELECT 'date_of_death', date_of_death, NULL FROM people
    UNION ALL SELECT 'birth_year', NULL, birth_year FROM people
    UNION ALL SELECT 'death_year', NULL, death_year FROM people
),
audited (table_name, column_name, target_type) AS (
    SELECT 'movies', 'date_published', 'date'
    UNION ALL SELECT 'movies', unnest(['budget', 'usa_gross_income', 'worlwide_gross_income']), 'bigint'
    UNION ALL SELECT 'people', unnest(['date_of_birth', 'date_of_death']), 'date'
    UNION ALL SELECT 'people', unnest(['birth_year', 'death_year']), 'bigint'
)
SELECT
    table_name,
    column_name,
    target_type,
    count(text) + count(number) AS value_count,
    value_count - count(TRY_CAST(trunc(number) AS BIGINT)) - count(*) FILTER (
        CASE target_type
            WHEN 'date' THEN regexp_full_match(text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND text >= '0001'
                AND TRY_CAST(text AS DATE) IS NOT NULL
            ELSE regexp_full_match(text, '[+-]?[0-9]+') AND TRY_CAST(text AS BIGINT) IS NOT NULL
        END
    ) AS failures,
    failures = 0 AS passed
FROM audited LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name, target_type
