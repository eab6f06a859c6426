SELECT 'v_avg_income_versus_budget' AS view_name, count(*) AS row_count
FROM genre_means WHERE avg_usa_gross_income > 60000
UNION ALL
SELECT 'v_avg_gross_income_per_genre_greater_than_avg_budget', count(*)
FROM genre_means WHERE avg_usa_gross_income > (SELECT avg(budget) FROM cleaned_films)
UNION ALL
SELECT 'v_max_ratings_per_writer', count(*)
FROM (SELECT DISTINCT name FROM cleaned_role_rows JOIN ratings USING (title_id) WHERE category = 'writer')
UNION ALL
SELECT 'v_avg_gdp_to_budget', count(DISTINCT year)
FROM geo_films JOIN gdp_facts USING (year) WHERE country = 'Mexico' AND country_name = country AND budget IS NOT NULL
UNION ALL
SELECT 'v_avg_gdp_to_duration', count(DISTINCT year)
FROM geo_films JOIN gdp_facts USING (year) WHERE country = 'United States' AND country_name = country
UNION ALL
SELECT 'v_avg_population_to_vote', count(DISTINCT year)
FROM geo_films JOIN ratings USING (title_id) JOIN population_facts USING (year)
WHERE country = 'United States' AND country_name = country
