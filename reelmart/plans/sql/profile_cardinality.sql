SELECT
    table_name,
    unnest(['title_id', 'name_id']) AS column_name,
    row_count,
    unnest([titles, persons]) AS distinct_values
FROM (
    SELECT 'title_principals', count(*), count(DISTINCT title_id), count(DISTINCT name_id) FROM title_principals
    UNION ALL
    SELECT role || '_movie', count(category), count(DISTINCT title_id), count(DISTINCT name_id)
    FROM (VALUES ('actor'), ('director'), ('writer')) roles (role) LEFT JOIN title_principals ON category = role
    GROUP BY role
) counts (table_name, row_count, titles, persons)
