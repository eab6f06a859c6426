SELECT
    'budget' AS measure,
    count(*) AS n,
    CASE WHEN min(profit) < max(profit) AND min(budget) < max(budget) THEN corr(profit, budget) END AS corr
FROM dollar_films
UNION ALL
SELECT
    'rating',
    count(*),
    CASE WHEN min(profit) < max(profit) AND min(mean_vote) < max(mean_vote) THEN corr(profit, mean_vote) END
FROM dollar_films JOIN distinct_ratings USING (title_id)
WHERE mean_vote IS NOT NULL
