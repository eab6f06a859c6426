SELECT name, max(us_voters_rating) AS max_us_rating, max(non_us_voters_rating) AS max_non_us_rating
FROM cleaned_role_rows JOIN ratings USING (title_id)
WHERE category = 'writer'
GROUP BY ALL
