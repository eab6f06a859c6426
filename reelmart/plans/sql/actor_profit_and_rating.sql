WITH parts AS (
    SELECT DISTINCT name_id, title_id
    FROM title_principals JOIN cleaned_films USING (title_id)
    WHERE category = 'actor' AND name_id IS NOT NULL
),
profits AS (SELECT name_id, avg(profit) AS avg_profit FROM parts JOIN dollar_films USING (title_id) GROUP BY ALL),
votes AS (SELECT name_id, avg(mean_vote) AS avg_rating FROM parts JOIN distinct_ratings USING (title_id) GROUP BY ALL)
SELECT name_id, count(*) AS films, avg_profit, avg_rating
FROM parts LEFT JOIN profits USING (name_id) LEFT JOIN votes USING (name_id)
GROUP BY ALL
