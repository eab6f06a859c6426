WITH films AS (
    SELECT
        title_id, title, year,
        CASE string_split(country, ', ')[1]
            WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' ELSE string_split(country, ', ')[1]
        END AS country,
        if(cost[1] = '$', cost[2]::BIGINT, NULL) AS budget,
        if(world[1] = '$', world[2]::BIGINT, NULL) AS worldwide_income
    FROM priced_films
),
billed AS (
    SELECT
        title_id, if(category = 'actress', 'actor', category) AS role, name_id,
        min(ordering) AS place, min(name) AS name
    FROM title_principals JOIN people USING (name_id)
    GROUP BY ALL
),
lists AS (
    SELECT title_id, role, list(name ORDER BY place NULLS LAST, name_id) AS billing
    FROM billed WHERE name NOTNULL
    GROUP BY ALL
)
SELECT
    *,
    worldwide_income - budget AS profit,
    (SELECT avg(mean_vote) FROM distinct_ratings r WHERE r.title_id = f.title_id) AS mean_vote,
    (SELECT avg(gdp) FROM gdp_long g WHERE country_name = f.country AND g.year = f.year) AS gdp,
    (SELECT avg(population) FROM population_long p WHERE country_name = f.country AND p.year = f.year) AS population,
    coalesce((SELECT billing FROM lists l WHERE l.title_id = f.title_id AND role = 'director'), []) AS directors,
    coalesce((SELECT billing FROM lists l WHERE l.title_id = f.title_id AND role = 'writer'), []) AS writers,
    coalesce((SELECT billing FROM lists l WHERE l.title_id = f.title_id AND role = 'actor'), []) AS performers
FROM films f
