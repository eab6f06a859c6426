SELECT p.* REPLACE (
    CASE WHEN NOT repaired THEN p.date_of_death END AS date_of_death,
    CASE WHEN repaired THEN p.date_of_death ELSE p.reason_of_death END AS reason_of_death
)
FROM (SELECT *, coalesce(NOT regexp_matches(date_of_death, '[0-9]'), false) AS repaired FROM people) p
