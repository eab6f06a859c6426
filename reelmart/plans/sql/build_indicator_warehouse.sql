WITH pairs AS (SELECT DISTINCT f[1] AS name, f[2] AS code FROM valid_lines WHERE source = 'gdp_long.csv'),
numbered AS MATERIALIZED (SELECT name, (row_number() OVER ())::VARCHAR AS id FROM pairs),
ids (table_name, id) AS (
    SELECT replace(source, '.csv', ''), f[1] FROM valid_lines
    UNION ALL SELECT 'countries', id FROM numbered
    UNION ALL SELECT split_part(source, '_', 1), id FROM valid_lines JOIN numbered ON f[1] = name
        WHERE source IN ('gdp_long.csv', 'population_long.csv')
),
written (layer, table_name) AS (
    SELECT 'staging', unnest(['gdp_wide', 'population_wide', 'gdp_long', 'population_long'])
    UNION ALL SELECT 'modeled', unnest(['countries', 'gdp', 'population'])
)
SELECT layer, w.table_name, count(i.table_name) AS row_count, count(DISTINCT id) AS country_count
FROM written w LEFT JOIN ids i ON w.table_name = i.table_name
GROUP BY ALL
