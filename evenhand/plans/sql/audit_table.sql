-- uses: upsert_current_scores, present_records
SELECT model_id, row_id, holdout, p1, label, prediction, greatest(p1, 1 - p1) AS confidence,
       prediction != label AS wrong, sex_male,
       (age > (SELECT median(age) FROM present_records))::INT AS age_binary
FROM upsert_current_scores JOIN present_records USING (row_id)
WHERE label IS NOT NULL
