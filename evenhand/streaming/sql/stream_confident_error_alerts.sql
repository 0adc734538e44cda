-- uses: present_records
SELECT model_id, row_id, label, count(DISTINCT score_id) AS n_scores, min(scored_at) AS first_at,
       max(scored_at) AS last_at, max(greatest(p1, 1 - p1)) AS max_confidence
FROM score_log JOIN present_records USING (row_id)
WHERE p1 BETWEEN 0 AND 1 AND NOT isnan(p1) AND (p1 > 0.5)::INT != label
  AND greatest(p1, 1 - p1) > 0.95::DOUBLE
GROUP BY ALL
