SELECT name_id, count(*) AS approx_credits, (SELECT count(name_id) FROM title_principals) AS total_credits
FROM title_principals
WHERE name_id IS NOT NULL
GROUP BY name_id
HAVING count(*) * 1000 >= (SELECT count(name_id) FROM title_principals)
