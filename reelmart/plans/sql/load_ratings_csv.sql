SELECT * EXCLUDE (exported_at, line_id) FROM delivered_ratings
