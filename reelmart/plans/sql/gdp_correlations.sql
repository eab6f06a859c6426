WITH films AS (SELECT * FROM geo_films JOIN yearly_gdp USING (country, year) WHERE gdp IS NOT NULL),
pairs (country, gdp, measure, value) AS (
    SELECT country, gdp, 'duration', duration FROM films
    UNION ALL SELECT country, gdp, 'rating', mean_vote FROM films JOIN distinct_ratings USING (title_id)
    UNION ALL SELECT country, gdp, 'budget', budget FROM films WHERE budget_currency = '$'
    UNION ALL SELECT country, gdp, 'income', worlwide_gross_income FROM films WHERE worlwide_gross_income_currency = '$'
)
SELECT
    country,
    measure,
    count(*) AS n,
    CASE WHEN min(gdp) < max(gdp) AND min(value) < max(value) THEN corr(gdp, value) END AS corr
FROM pairs
WHERE value IS NOT NULL
GROUP BY ALL
