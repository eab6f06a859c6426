SELECT
    title_id,
    world[1] AS currency,
    (CASE WHEN worlwide_gross_income IS NULL THEN usa[2] ELSE world[2] END)::BIGINT AS amount,
    worlwide_gross_income IS NULL AND usa_gross_income IS NOT NULL AS used_fallback
FROM priced_films
