SELECT country, year, gdp, avg(us_voters_rating) AS avg_us, avg(non_us_voters_rating) AS avg_non_us
FROM geo_films JOIN distinct_ratings USING (title_id) JOIN yearly_gdp USING (country, year)
GROUP BY ALL
