-- uses: compared_predictions
SELECT model_id, sex_male, age_binary, baseline_id, count(*) AS n,
       count(*) FILTER (baseline_prediction = 0 AND prediction = 1) AS n_gained,
       count(*) FILTER (baseline_prediction = 1 AND prediction = 0) AS n_lost,
       count(*) FILTER (baseline_prediction != label AND NOT wrong) AS n_corrected,
       count(*) FILTER (baseline_prediction = label AND wrong) AS n_spoiled
FROM compared_predictions
WHERE model_id != baseline_id AND sex_male IS NOT NULL AND age_binary IS NOT NULL
GROUP BY ALL
