SELECT avg(duration) AS avg_duration, year, avg(gdp) AS avg_gdp
FROM geo_films JOIN gdp_facts USING (year)
WHERE country = 'United States' AND country_name = country
GROUP BY ALL
