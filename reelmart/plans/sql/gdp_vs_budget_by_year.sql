SELECT avg(gdp) AS avg_gdp, avg(budget) AS avg_budget, avg(worlwide_gross_income) AS avg_worldwide_income, year
FROM geo_films JOIN gdp_facts USING (year)
WHERE country = 'Mexico' AND country_name = country AND budget IS NOT NULL
GROUP BY ALL
