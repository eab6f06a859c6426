SELECT *, row_number() OVER (ORDER BY country_name NULLS FIRST, country_code NULLS FIRST) AS country_id
FROM country_pairs
