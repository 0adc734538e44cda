-- uses: confident_errors_quantile, answer_pairs
SELECT model_id, row_id, confidence, true_band != sent_band AS age_changed,
       true_sex != sent_sex AS sex_changed
FROM confident_errors_quantile LEFT JOIN answer_pairs USING (row_id)
