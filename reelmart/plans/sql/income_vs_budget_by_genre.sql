SELECT * FROM genre_means WHERE avg_usa_gross_income > 60000
