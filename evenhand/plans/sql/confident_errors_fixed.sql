-- uses: audit_table
SELECT model_id, row_id, label, prediction, p1, confidence,
       count(*) OVER (PARTITION BY model_id) AS n_confident_errors,
       row_id = min(row_id) OVER (PARTITION BY model_id) AS is_first
FROM audit_table
WHERE wrong AND confidence > 0.95::DOUBLE
