SELECT * EXCLUDE (production_company, actors)
FROM distinct_movies JOIN role_rows USING (title_id)
WHERE category = 'writer' AND name = birth_name AND country = 'USA'
