WITH staged AS (SELECT country_code, year, avg(gdp) AS old_gdp FROM gdp_long GROUP BY ALL),
released AS (SELECT country_code, year, avg(value) AS new_gdp FROM wide_figures WHERE measure = 'gdp' GROUP BY ALL)
SELECT
    country_code,
    year,
    CASE
        WHEN old_gdp IS NULL AND new_gdp IS NOT NULL THEN 'added'
        WHEN old_gdp IS NOT NULL AND new_gdp IS NULL THEN 'withdrawn'
        WHEN abs(new_gdp - old_gdp) > abs(old_gdp) / 1000000 THEN 'revised'
    END AS status,
    old_gdp,
    new_gdp
FROM staged FULL JOIN released USING (country_code, year)
WHERE country_code IS NOT NULL AND year BETWEEN 1960 AND 2018 AND status IS NOT NULL
