-- The rows of the cleaned role tables, of every category and without their generated key.
SELECT r.* EXCLUDE (date_of_birth, spouses_with_children) REPLACE (
    TRY_CAST(trunc(r.birth_year) AS BIGINT) AS birth_year, TRY_CAST(trunc(r.death_year) AS BIGINT) AS death_year
)
FROM role_rows r
WHERE r.birth_year IS NOT NULL AND r.death_year IS NOT NULL
