SELECT * FROM cleaned_films
