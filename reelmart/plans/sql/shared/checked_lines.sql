-- Every data line with the reason why it is invalid, if it is.
SELECT
    s.*,
    CASE
        WHEN f IS NULL THEN 'quoting'
        WHEN len(f) NOT BETWEEN fewest AND most THEN 'field_count'
        WHEN len([i FOR i IN bigints IF NOT regexp_full_match(f[i], '[+-]?[0-9]{1,18}')]) > 0 THEN 'number'
        WHEN len([
            i FOR i IN doubles
            IF NOT regexp_full_match(f[i], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                OR (f[i] IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST(f[i] AS DOUBLE)), false))
        ]) > 0 THEN 'number'
    END AS reason
FROM split_lines s
JOIN (
    VALUES
        ('movies_csv', 22, 22, [4, 7, 16], [15, 20, 21, 22]),
        ('people_csv', 1, 20, [15, 16, 17, 18], [4, 7, 11]),
        ('ratings_csv', 49, 49, [3] || range(6, 16), [2, 4, 5] || range(16, 50)),
        ('principals_csv', 6, 6, [2], []),
        ('gdp_long.csv', 6, 6, [5], [6]),
        ('population_long.csv', 6, 6, [5, 6], []),
        ('gdp_wide.csv', 65, 65, [], range(5, 65)),
        ('population_wide.csv', 65, 65, [], range(5, 65))
) layouts (source, fewest, most, bigints, doubles) USING (source)
WHERE line_no > 1 AND line != ''
