-- The country dimension without its generated key.
SELECT DISTINCT country_name, country_code FROM gdp_long
