WITH figures (measure, country_name, year, value) AS (
    SELECT 'gdp', country_name, year, gdp FROM gdp_long
    UNION ALL SELECT 'population', country_name, year, population FROM population_long
),
missing AS (
    SELECT measure, country_name, unnest(range(1960, 2019)) AS year
    FROM (SELECT DISTINCT measure, country_name FROM figures WHERE country_name IS NOT NULL)
    EXCEPT
    SELECT measure, country_name, year FROM figures WHERE value IS NOT NULL
)
SELECT measure, country_name, min(year) AS first_year, max(year) AS last_year
FROM (SELECT *, year - row_number() OVER (PARTITION BY measure, country_name ORDER BY year) AS run FROM missing)
GROUP BY measure, country_name, run
