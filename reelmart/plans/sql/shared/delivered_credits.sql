-- The typed rows of the delivered credits, with the version of their line.
SELECT
    f[1] AS title_id, f[2]::BIGINT AS ordering, f[3] AS name_id, f[4] AS category, f[5] AS job, f[6] AS characters,
    exported_at, line_id
FROM valid_lines
WHERE source = 'principals_csv'
