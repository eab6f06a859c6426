-- The mean US income and budget of each genre.
SELECT genre, avg(usa_gross_income) AS avg_usa_gross_income, avg(budget) AS avg_budget FROM cleaned_films GROUP BY ALL
