SELECT
    split_part(source, '_', 1) AS measure,
    f[1] AS country_name, f[2] AS country_code, f[3] AS indicator_name, f[4] AS indicator_code,
    [figure::DOUBLE FOR figure IN f[5:64]] AS year_values
FROM valid_lines
WHERE source IN ('gdp_wide.csv', 'population_wide.csv')
