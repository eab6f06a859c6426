-- One row per valid line of the wide indicator files and published year.
SELECT
    split_part(source, '_', 1) AS measure,
    f[1] AS country_name, f[2] AS country_code, f[3] AS indicator_name, f[4] AS indicator_code,
    year, f[year - 1955]::DOUBLE AS value
FROM (
    SELECT *, unnest(range(1960, 2019)) AS year FROM valid_lines WHERE source IN ('gdp_wide.csv', 'population_wide.csv')
)
