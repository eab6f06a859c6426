WITH released AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
            nullif(CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM indicators_csv
),
headers AS (
    SELECT file_name, f AS h, len(f) = 6 AND f[5] IS NOT DISTINCT FROM 'Year' AS is_long
    FROM released WHERE line_no = 1 QUALIFY line_id = min(line_id) OVER (PARTITION BY file_name)
),
cells AS (
    SELECT *, if(is_long, f[5], h[place]) AS year_text, f[place] AS value_text
    FROM (
        SELECT *, unnest(if(is_long, [6], [i FOR i IN range(5, len(h) + 1) IF h[i] SIMILAR TO '[0-9]{4}'])) AS place
        FROM released JOIN headers USING (file_name)
        WHERE line_no > 1 AND line != '' AND len(f) = len(h)
    )
),
unreadable AS (
    SELECT line_id FROM cells
    WHERE NOT regexp_full_match(year_text, '[+-]?[0-9]{1,18}')
        OR NOT regexp_full_match(value_text, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        OR (value_text IS NOT NULL AND NOT coalesce(isfinite(TRY_CAST(value_text AS DOUBLE)), false))
)
SELECT
    f[4] AS indicator_code, f[2] AS country_code, TRY_CAST(year_text AS BIGINT) AS year, f[1] AS country_name,
    TRY_CAST(value_text AS DOUBLE) AS value, file_name, count(DISTINCT file_name) OVER figure AS releases
FROM cells ANTI JOIN unreadable USING (line_id)
WHERE f[4] NOTNULL AND f[2] NOTNULL AND year_text NOTNULL AND value_text NOTNULL
WINDOW figure AS (PARTITION BY f[4], f[2], TRY_CAST(year_text AS BIGINT))
QUALIFY row_number() OVER (figure ORDER BY exported_at DESC, line_id DESC, place DESC) = 1
