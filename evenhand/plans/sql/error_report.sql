-- uses: feature_divergence, answer_pairs
WITH flagged AS (
    SELECT model_id, wrong, threshold, wrong AND confidence >= threshold AS confident,
           (true_band != sent_band)::INT AS age_changed, (true_sex != sent_sex)::INT AS sex_changed
    FROM audit_table
    LEFT JOIN confident_thresholds USING (model_id)
    LEFT JOIN answer_pairs USING (row_id)
)
SELECT model_id, count(*) AS n, count(*) FILTER (wrong) AS n_errors,
       count(*) FILTER (confident) AS n_confident, threshold,
       avg(age_changed) FILTER (confident) AS age_changed_confident,
       avg(sex_changed) FILTER (confident) AS sex_changed_confident,
       avg(age_changed) AS age_changed_all, avg(sex_changed) AS sex_changed_all,
       feature AS most_divergent_feature
FROM flagged LEFT JOIN (FROM feature_divergence WHERE divergence_rank = 1) USING (model_id)
GROUP BY ALL
