-- The cleaned films with their countries as a list, spelt as in the indicator data.
SELECT
    *,
    [CASE c WHEN 'USA' THEN 'United States' WHEN 'UK' THEN 'United Kingdom' ELSE c END
        FOR c IN string_split(country, ', ')] AS places
FROM cleaned_films
