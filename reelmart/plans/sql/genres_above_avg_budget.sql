SELECT genre, avg_usa_gross_income
FROM genre_means
WHERE avg_usa_gross_income > (SELECT avg(budget) FROM cleaned_films)
