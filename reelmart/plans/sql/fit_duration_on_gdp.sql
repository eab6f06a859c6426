WITH rates AS (
    SELECT this.country, this.year, this.gdp / earlier.gdp - 1 AS growth
    FROM yearly_gdp this JOIN yearly_gdp earlier ON this.country = earlier.country AND this.year - 1 = earlier.year
    WHERE this.gdp > 0 AND earlier.gdp > 0
)
SELECT country, count(*) AS n, regr_intercept(duration, growth) AS intercept, regr_slope(duration, growth) AS slope
FROM geo_films JOIN rates USING (country, year)
WHERE duration IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10 AND count(DISTINCT growth) > 1
