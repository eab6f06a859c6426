SELECT language, avg(budget) AS avg_budget
FROM cleaned_films
WHERE language != 'None'
GROUP BY ALL
HAVING avg(budget) > 1000000
