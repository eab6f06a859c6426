-- The coefficients of a regression on two predictors, from their three pairwise correlations.
WITH moments AS (
    SELECT
        count(*) AS n,
        avg(profit) AS mean_p, avg(budget) AS mean_b, avg(mean_vote) AS mean_r,
        stddev_pop(profit) AS sd_p, stddev_pop(budget) AS sd_b, stddev_pop(mean_vote) AS sd_r,
        if(sd_p > 0, corr(profit, budget), 0) AS pb,
        if(sd_p > 0, corr(profit, mean_vote), 0) AS pr,
        corr(budget, mean_vote) AS br,
        CASE WHEN sd_b > 0 AND sd_r > 0 AND 1 - br * br > 1e-12 THEN 1 - br * br END AS independence
    FROM dollar_films JOIN distinct_ratings USING (title_id)
    WHERE mean_vote IS NOT NULL
),
weights AS (
    SELECT
        *,
        (pb - pr * br) / independence * sd_p / sd_b AS budget_weight,
        (pr - pb * br) / independence * sd_p / sd_r AS rating_weight
    FROM moments
)
SELECT
    n,
    mean_p - budget_weight * mean_b - rating_weight * mean_r AS intercept,
    budget_weight,
    rating_weight,
    CASE WHEN sd_p > 0 THEN (pb * pb + pr * pr - 2 * pb * pr * br) / independence END AS r_squared
FROM weights
