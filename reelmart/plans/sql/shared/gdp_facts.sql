-- The modeled table gdp, with its country's name and code in place of the generated keys.
SELECT indicator_name, year, gdp, country_name, c.country_code
FROM gdp_long JOIN country_pairs c USING (country_name)
