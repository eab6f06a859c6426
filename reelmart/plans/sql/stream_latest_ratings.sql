SELECT * EXCLUDE (line_id) FROM delivered_ratings WHERE title_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY exported_at DESC, line_id DESC) = 1
