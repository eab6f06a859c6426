SELECT
    country,
    year,
    avg(population) AS population,
    avg(us_voters_rating) AS avg_us,
    avg(non_us_voters_rating) AS avg_non_us
FROM geo_films JOIN distinct_ratings USING (title_id) JOIN population_facts USING (year)
WHERE country_name = country
GROUP BY ALL
