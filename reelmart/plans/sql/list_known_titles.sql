SELECT *
FROM (
    SELECT name_id, generate_subscripts(pieces, 1)::BIGINT AS position, unnest(pieces) AS title_id
    FROM (SELECT name_id, string_split(known_for_titles, ',') AS pieces FROM people)
)
WHERE title_id != ''
