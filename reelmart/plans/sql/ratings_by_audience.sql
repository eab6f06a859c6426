WITH genres AS (SELECT DISTINCT title_id, unnest(string_split(genre, ', ')) AS genre FROM movies),
figures AS MATERIALIZED (
    UNPIVOT (SELECT row_number() OVER () AS row_no, * FROM distinct_ratings)
    ON COLUMNS('^(allgenders|males|females)_') INTO NAME figure VALUE amount
),
voted AS (
    SELECT v.title_id, v.mean_vote, v.figure[:-7] AS voter_group, v.amount AS votes, a.amount AS avg_vote
    FROM figures v JOIN figures a ON v.row_no = a.row_no AND a.figure = v.figure[:-7] || '_avg_vote'
)
SELECT
    genre, voter_group, count(DISTINCT title_id) AS titles, sum(votes) AS votes,
    sum(votes * avg_vote) / sum(votes) AS group_rating, sum(votes * mean_vote) / sum(votes) AS overall_rating
FROM genres JOIN voted USING (title_id)
WHERE genre != '' AND votes > 0 AND mean_vote IS NOT NULL
GROUP BY genre, voter_group
