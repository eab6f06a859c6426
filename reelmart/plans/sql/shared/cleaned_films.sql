-- The table movies_clean.
SELECT
    title_id, title, original_title, year, genre, duration, country, language, director, writer, production_company,
    actors, description, avg_vote AS avg_votes, votes, cost[1] AS budget_currency, cost[2]::BIGINT AS budget,
    usa[2]::BIGINT AS usa_gross_income, world[1] AS worlwide_gross_income_currency,
    world[2]::BIGINT AS worlwide_gross_income, metascore, reviews_from_users, reviews_from_critics
FROM priced_films p
WHERE p.usa_gross_income IS NOT NULL AND p.worlwide_gross_income IS NOT NULL
