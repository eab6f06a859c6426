-- The modeled ratings with their voter groups as two lists.
SELECT
    title_id, weighted_average_vote, total_votes, mean_vote, median_vote, votes_10, votes_9, votes_8, votes_7,
    votes_6, votes_5, votes_4, votes_3, votes_2, votes_1,
    list_value(*COLUMNS('^(allgenders|males|females)_.*_avg_vote$')) AS group_avg_vote,
    list_value(*COLUMNS('^(allgenders|males|females)_.*_votes$')) AS group_votes,
    top1000_voters_rating, top1000_voters_votes, us_voters_rating, us_voters_votes, non_us_voters_rating,
    non_us_voters_votes
FROM distinct_ratings
