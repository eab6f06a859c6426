-- The typed rows of the delivered ratings, with the version of their line.
SELECT
    f[1] AS title_id, f[2]::DOUBLE AS weighted_average_vote, f[3]::BIGINT AS total_votes, f[4]::DOUBLE AS mean_vote,
    f[5]::DOUBLE AS median_vote, f[6]::BIGINT AS votes_10, f[7]::BIGINT AS votes_9, f[8]::BIGINT AS votes_8,
    f[9]::BIGINT AS votes_7, f[10]::BIGINT AS votes_6, f[11]::BIGINT AS votes_5, f[12]::BIGINT AS votes_4,
    f[13]::BIGINT AS votes_3, f[14]::BIGINT AS votes_2, f[15]::BIGINT AS votes_1,
    f[16]::DOUBLE AS allgenders_0age_avg_vote, f[17]::DOUBLE AS allgenders_0age_votes,
    f[18]::DOUBLE AS allgenders_18age_avg_vote, f[19]::DOUBLE AS allgenders_18age_votes,
    f[20]::DOUBLE AS allgenders_30age_avg_vote, f[21]::DOUBLE AS allgenders_30age_votes,
    f[22]::DOUBLE AS allgenders_45age_avg_vote, f[23]::DOUBLE AS allgenders_45age_votes,
    f[24]::DOUBLE AS males_allages_avg_vote, f[25]::DOUBLE AS males_allages_votes,
    f[26]::DOUBLE AS males_0age_avg_vote, f[27]::DOUBLE AS males_0age_votes, f[28]::DOUBLE AS males_18age_avg_vote,
    f[29]::DOUBLE AS males_18age_votes, f[30]::DOUBLE AS males_30age_avg_vote, f[31]::DOUBLE AS males_30age_votes,
    f[32]::DOUBLE AS males_45age_avg_vote, f[33]::DOUBLE AS males_45age_votes,
    f[34]::DOUBLE AS females_allages_avg_vote, f[35]::DOUBLE AS females_allages_votes,
    f[36]::DOUBLE AS females_0age_avg_vote, f[37]::DOUBLE AS females_0age_votes,
    f[38]::DOUBLE AS females_18age_avg_vote, f[39]::DOUBLE AS females_18age_votes,
    f[40]::DOUBLE AS females_30age_avg_vote, f[41]::DOUBLE AS females_30age_votes,
    f[42]::DOUBLE AS females_45age_avg_vote, f[43]::DOUBLE AS females_45age_votes,
    f[44]::DOUBLE AS top1000_voters_rating, f[45]::DOUBLE AS top1000_voters_votes, f[46]::DOUBLE AS us_voters_rating,
    f[47]::DOUBLE AS us_voters_votes, f[48]::DOUBLE AS non_us_voters_rating, f[49]::DOUBLE AS non_us_voters_votes,
    exported_at, line_id
FROM valid_lines
WHERE source = 'ratings_csv'
