SELECT count(*) AS films, count(*) FILTER (NOT has_actor) AS without_actor, without_actor = 0 AS passed
FROM (
    SELECT EXISTS (FROM role_rows r WHERE r.title_id = m.title_id AND category = 'actor') AS has_actor
    FROM distinct_movies m
)
