-- The typed rows of the delivered movies, with the version of their line.
SELECT
    f[1] AS title_id, f[2] AS title, f[3] AS original_title, f[4]::BIGINT AS year, f[5] AS date_published,
    f[6] AS genre, f[7]::BIGINT AS duration, f[8] AS country, f[9] AS language, f[10] AS director, f[11] AS writer,
    f[12] AS production_company, f[13] AS actors, f[14] AS description, f[15]::DOUBLE AS avg_vote,
    f[16]::BIGINT AS votes, f[17] AS budget, f[18] AS usa_gross_income, f[19] AS worlwide_gross_income,
    f[20]::DOUBLE AS metascore, f[21]::DOUBLE AS reviews_from_users, f[22]::DOUBLE AS reviews_from_critics,
    exported_at, line_id
FROM valid_lines
WHERE source = 'movies_csv'
