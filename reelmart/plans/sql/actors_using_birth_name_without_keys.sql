SELECT * EXCLUDE (production_company, actors)
FROM distinct_movies JOIN role_rows USING (title_id)
WHERE category = 'actor' AND name = birth_name
