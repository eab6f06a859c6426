SELECT avg(population) AS avg_population, year, avg(mean_vote) AS avg_vote
FROM geo_films JOIN distinct_ratings USING (title_id) JOIN population_facts USING (year)
WHERE country = 'United States' AND country_name = country
GROUP BY ALL
