-- uses: compared_predictions
WITH staged AS (
    SELECT model_id, baseline_id, debiased_for, label, unnest(['before', 'after']) AS stage,
           unnest([baseline_prediction, prediction]) AS prediction,
           if(debiased_for = 'sex', sex_male, sex_male * age_binary) AS privileged
    FROM compared_predictions
    WHERE debiased_for != 'none'
)
SELECT model_id, stage, baseline_id, debiased_for, count(*) AS n,
       avg((prediction = label)::INT) AS accuracy,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
       coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
       avg(prediction) FILTER (privileged = 0)
           / nullif(avg(prediction) FILTER (privileged = 1), 0) AS disparate_impact,
       avg(prediction) FILTER (privileged = 0)
           - avg(prediction) FILTER (privileged = 1) AS parity_difference
FROM staged
WHERE privileged IS NOT NULL
GROUP BY model_id, stage, baseline_id, debiased_for
