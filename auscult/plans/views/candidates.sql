-- Scores of candidate models that can be judged.
SELECT model_name, holdout, base_score AS score, target AS diseased
FROM candidate_scores WHERE base_score BETWEEN 0 AND 1 AND target IN (0, 1)
