-- The modeled table population, with its country's name and code in place of the generated keys.
SELECT indicator_name, year, population, country_name, c.country_code
FROM population_long JOIN country_pairs c USING (country_name)
