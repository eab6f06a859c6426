SELECT genre, max(duration) AS max_duration
FROM cleaned_films
WHERE title_id IN (SELECT title_id FROM cleaned_role_rows WHERE category = 'actor') AND duration > 80
GROUP BY ALL
