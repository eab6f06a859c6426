SELECT title_id, title, country, year, budget, worlwide_gross_income AS worldwide_income, profit
FROM dollar_films
WHERE profit < 0
ORDER BY profit, title_id, title NULLS FIRST, country NULLS FIRST, year NULLS FIRST, budget
LIMIT 12
