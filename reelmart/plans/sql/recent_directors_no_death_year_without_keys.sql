SELECT m.* EXCLUDE (title_id, production_company, actors), r.* EXCLUDE (title_id)
FROM distinct_movies m LEFT JOIN role_rows r ON director = name AND category = 'director'
WHERE year > 2015 AND death_year IS NULL
