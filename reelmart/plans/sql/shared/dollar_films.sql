-- The cleaned films whose budget and worldwide income are both in dollars.
SELECT *, worlwide_gross_income - budget AS profit
FROM geo_films
WHERE budget_currency = '$' AND worlwide_gross_income_currency = '$'
