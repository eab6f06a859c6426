-- The rows of the role tables, of every category and without their generated key.
SELECT
    name, birth_name, height, bio, birth_details, birth_year, date_of_birth, place_of_birth, death_details,
    death_year, spouses, divorces, spouses_with_children, children, known_for_titles, title_id, category, characters,
    reason_of_death
FROM title_principals JOIN people USING (name_id)
