WITH listed (title_id, role, name) AS (
    SELECT title_id, 'director', unnest(string_split(director, ', ')) FROM movies
    UNION SELECT title_id, 'writer', unnest(string_split(writer, ', ')) FROM movies
    UNION SELECT title_id, 'actor', unnest(string_split(actors, ', ')) FROM movies
),
counted AS (
    SELECT
        l.title_id, l.role, l.name, min(p.name_id) AS by_name, min(c.name_id) AS by_credit,
        count(DISTINCT p.name_id) AS namesakes, count(DISTINCT c.name_id) AS credited
    FROM listed l
    LEFT JOIN people p ON p.name = l.name
    LEFT JOIN title_principals c ON c.name_id = p.name_id AND c.title_id = l.title_id
        AND if(c.category = 'actress', 'actor', c.category) = l.role
    WHERE l.name != ''
    GROUP BY ALL
)
SELECT
    title_id, role, name,
    CASE WHEN credited = 1 THEN by_credit WHEN namesakes = 1 THEN by_name END AS name_id,
    CASE
        WHEN credited = 1 THEN 'by_credit' WHEN namesakes = 1 THEN 'by_name' WHEN namesakes = 0 THEN 'unknown'
        ELSE 'ambiguous'
    END AS status,
    namesakes, credited
FROM counted
