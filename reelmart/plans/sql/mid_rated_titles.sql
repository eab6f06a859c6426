SELECT * FROM ratings WHERE mean_vote > 4 AND mean_vote < 6
