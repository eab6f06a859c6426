-- The table movies_geo.
SELECT
    title_id, title, original_title, year, genre, duration, places[1] AS country,
    nullif(array_to_string(places[2:], ', '), '') AS other_countries, language, director, writer, production_company,
    actors, description, avg_votes, votes, budget_currency, budget, usa_gross_income, worlwide_gross_income_currency,
    worlwide_gross_income, metascore, reviews_from_users, reviews_from_critics
FROM respelt_films
