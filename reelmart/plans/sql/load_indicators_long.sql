SELECT
    split_part(source, '_', 1) AS measure,
    f[1] AS country_name, f[2] AS country_code, f[3] AS indicator_name, f[4] AS indicator_code,
    f[5]::BIGINT AS year,
    CASE WHEN source = 'gdp_long.csv' THEN f[6]::DOUBLE END AS gdp,
    CASE WHEN source = 'population_long.csv' THEN f[6]::BIGINT END AS population
FROM valid_lines
WHERE source IN ('gdp_long.csv', 'population_long.csv')
