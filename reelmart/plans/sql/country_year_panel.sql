SELECT
    country AS country_name,
    year,
    gdp,
    population,
    gdp / nullif(population, 0) AS gdp_per_head,
    count(title_id) AS films,
    avg(duration) AS avg_duration,
    avg(avg_votes) AS avg_vote
FROM yearly_gdp
LEFT JOIN (SELECT country_name AS country, year, avg(population) AS population FROM population_long GROUP BY ALL)
    USING (country, year)
LEFT JOIN geo_films USING (country, year)
GROUP BY ALL
