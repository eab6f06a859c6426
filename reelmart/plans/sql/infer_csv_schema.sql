WITH headers AS (
    SELECT source, f FROM split_lines WHERE line_no = 1 AND source NOT LIKE '%.csv'
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY line_id) = 1
),
headings AS (SELECT source, len(f) AS width, generate_subscripts(f, 1) AS position, unnest(f) AS heading FROM headers),
cells AS (
    SELECT source, len(f) AS width, generate_subscripts(f, 1) AS position, unnest(f) AS cell
    FROM split_lines
    WHERE line_no > 1 AND line != ''
)
SELECT
    source,
    position::BIGINT AS position,
    heading AS column_name,
    CASE
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]{1,18}')) THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
            AND count(cell) = count(*) FILTER (isfinite(TRY_CAST(cell AS DOUBLE))) THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count
FROM headings LEFT JOIN cells USING (source, width, position)
GROUP BY ALL
