SELECT *
FROM (
    SELECT title_id, 'budget' AS column_name, budget AS raw_text FROM priced_films WHERE cost IS NULL
    UNION ALL SELECT title_id, 'usa_gross_income', usa_gross_income FROM priced_films WHERE usa IS NULL
    UNION ALL SELECT title_id, 'worlwide_gross_income', worlwide_gross_income FROM priced_films WHERE world IS NULL
)
WHERE raw_text IS NOT NULL
