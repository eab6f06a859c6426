SELECT outcome, count(*) AS films
FROM (
    SELECT 'no_income' AS outcome FROM distinct_movies WHERE usa_gross_income IS NULL OR worlwide_gross_income IS NULL
    UNION ALL
    SELECT
        CASE
            WHEN country IS NULL THEN 'no_country'
            WHEN NOT EXISTS (FROM gdp_long WHERE country_name = country) THEN 'unknown_country'
            WHEN gdp IS NULL THEN 'no_gdp_that_year'
            ELSE 'matched'
        END
    FROM geo_films LEFT JOIN yearly_gdp USING (country, year)
)
GROUP BY ALL
