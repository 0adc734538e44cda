-- uses: batch_score_records
SELECT model_id, row_id, recorded_at, p1, prediction, confidence
FROM batch_score_records JOIN census_records USING (row_id)
