SELECT
    category,
    count(*) AS credits,
    count(*) FILTER (missing_film) AS without_film,
    count(*) FILTER (missing_person) AS without_person
FROM checked_credits
GROUP BY category
