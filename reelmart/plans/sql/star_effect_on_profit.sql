WITH parts AS (
    SELECT name_id, title_id, min(year) AS year
    FROM title_principals JOIN movies USING (title_id)
    WHERE category IN ('actor', 'actress') AND name_id IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
titles AS (
    SELECT title_id, max(earlier) AS experience
    FROM (SELECT title_id, rank() OVER (PARTITION BY name_id ORDER BY year) - 1 AS earlier FROM parts)
    GROUP BY ALL
)
SELECT
    CASE WHEN experience = 0 THEN 'newcomer' WHEN experience < 10 THEN 'known' ELSE 'star' END AS band,
    count(*) AS films,
    avg(profit) AS avg_profit,
    avg(avg_votes) AS avg_vote
FROM dollar_films JOIN titles USING (title_id)
GROUP BY ALL
