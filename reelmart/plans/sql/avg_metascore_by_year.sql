SELECT year, avg(metascore) AS avg_metascore
FROM cleaned_films JOIN cleaned_role_rows USING (title_id)
WHERE category = 'writer' AND metascore IS NOT NULL
GROUP BY ALL
