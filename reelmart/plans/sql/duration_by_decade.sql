SELECT
    year - (year % 10 + 10) % 10 AS decade,
    count(*) AS films,
    median(duration::DOUBLE) AS median_duration,
    count(*) FILTER (duration BETWEEN 71 AND 119) AS mid_films,
    mid_films / films AS mid_share,
    avg(duration) FILTER (duration BETWEEN 71 AND 119) AS avg_mid_duration
FROM distinct_movies
WHERE year IS NOT NULL AND duration IS NOT NULL
GROUP BY 1
