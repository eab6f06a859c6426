SELECT * FROM geo_films
