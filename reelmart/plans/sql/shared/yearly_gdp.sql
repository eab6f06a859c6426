-- One GDP figure per country and year.
SELECT country_name AS country, year, avg(gdp) AS gdp
FROM gdp_long
WHERE country_name IS NOT NULL AND year IS NOT NULL
GROUP BY ALL
