SELECT DISTINCT year, reviews_from_critics
FROM cleaned_films JOIN cleaned_role_rows USING (title_id)
WHERE category = 'writer' AND reviews_from_critics > (SELECT avg(reviews_from_users) FROM cleaned_films)
