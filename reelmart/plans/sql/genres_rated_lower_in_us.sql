SELECT
    genre,
    avg(duration) AS avg_duration,
    avg(non_us_voters_rating) AS non_us_rating_avg,
    avg(us_voters_rating) AS us_rating_avg
FROM cleaned_films JOIN distinct_ratings USING (title_id)
GROUP BY ALL
HAVING non_us_rating_avg - us_rating_avg > 1e-9
