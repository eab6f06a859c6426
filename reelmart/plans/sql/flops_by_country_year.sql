SELECT country, year, gdp, count(*) AS films, count(*) FILTER (budget > worlwide_gross_income) AS flops
FROM dollar_films JOIN yearly_gdp USING (country, year)
GROUP BY ALL
