-- uses: confident_thresholds
SELECT model_id, row_id, label, prediction, confidence, threshold
FROM audit_table JOIN confident_thresholds USING (model_id)
WHERE wrong AND confidence >= threshold
