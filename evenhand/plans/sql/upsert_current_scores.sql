SELECT model_id, row_id, score_id, holdout, p1, (p1 > 0.5)::INT AS prediction, scored_at
FROM score_log
WHERE p1 BETWEEN 0 AND 1 AND NOT isnan(p1)
QUALIFY row_number() OVER (PARTITION BY model_id, row_id ORDER BY scored_at DESC, score_id DESC) = 1
