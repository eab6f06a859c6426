-- The typed rows of the delivered people, with the version of their line.
SELECT
    f[1] AS name_id, f[2] AS name, f[3] AS birth_name, f[4]::DOUBLE AS height, f[5] AS bio, f[6] AS birth_details,
    f[7]::DOUBLE AS birth_year, f[8] AS date_of_birth, f[9] AS place_of_birth, f[10] AS death_details,
    f[11]::DOUBLE AS death_year, f[12] AS date_of_death, f[13] AS place_of_death, f[14] AS reason_of_death,
    f[15]::BIGINT AS spouses, f[16]::BIGINT AS divorces, f[17]::BIGINT AS spouses_with_children,
    f[18]::BIGINT AS children, f[19] AS primary_profession, f[20] AS known_for_titles,
    exported_at, line_id
FROM valid_lines
WHERE source = 'people_csv'
