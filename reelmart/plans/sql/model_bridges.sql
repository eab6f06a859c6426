SELECT
    category || '_movie' AS bridge, title_id, name_id, CASE WHEN category = 'actor' THEN characters END AS characters
FROM title_principals
WHERE category IN ('actor', 'director', 'writer')
