-- The modeled films with each well-formed money text as a list of its currency and amount.
SELECT
    *,
    CASE WHEN regexp_full_match(budget, '[^ ]* [+-]?[0-9]{1,18}') THEN string_split(budget, ' ') END AS cost,
    CASE WHEN regexp_full_match(usa_gross_income, '[^ ]* [+-]?[0-9]{1,18}')
        THEN string_split(usa_gross_income, ' ') END AS usa,
    CASE WHEN regexp_full_match(worlwide_gross_income, '(?s)[^ ]* [+-]?[0-9]{1,18}( .*)?')
        THEN string_split(worlwide_gross_income, ' ') END AS world
FROM distinct_movies
