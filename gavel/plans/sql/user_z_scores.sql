SELECT * FROM z_scores
