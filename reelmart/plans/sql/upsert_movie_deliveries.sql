WITH updates AS (
    SELECT * EXCLUDE (exported_at, line_id) FROM delivered_movies WHERE title_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY exported_at DESC, line_id DESC) = 1
)
SELECT *, CASE WHEN title_id IN (SELECT title_id FROM movies) THEN 'updated' ELSE 'inserted' END AS action FROM updates
UNION ALL
SELECT *, 'kept' FROM distinct_movies ANTI JOIN updates USING (title_id)
