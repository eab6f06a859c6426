-- Every credit with whether its film and its person are unknown.
SELECT
    *,
    NOT EXISTS (FROM movies m WHERE m.title_id = c.title_id) AS missing_film,
    NOT EXISTS (FROM people p WHERE p.name_id = c.name_id) AS missing_person
FROM title_principals c
