SELECT * FROM role_rows JOIN packed_ratings USING (title_id) WHERE category = 'writer' AND non_us_voters_rating > 5
