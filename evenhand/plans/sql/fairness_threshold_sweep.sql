-- uses: audit_table
WITH decided AS (
    SELECT model_id, threshold_pct, label, sex_male AS privileged,
           (p1 > threshold_pct / 100)::INT AS prediction
    FROM (SELECT *, unnest(range(1, 100))::INT AS threshold_pct FROM audit_table)
    WHERE sex_male IS NOT NULL
)
SELECT model_id, threshold_pct, sum(prediction)::BIGINT AS n_predicted,
       avg((prediction = label)::INT) AS accuracy,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
       coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
       avg(prediction) FILTER (privileged = 0)
           / nullif(avg(prediction) FILTER (privileged = 1), 0) AS disparate_impact,
       avg(prediction) FILTER (privileged = 0)
           - avg(prediction) FILTER (privileged = 1) AS parity_difference
FROM decided
GROUP BY model_id, threshold_pct
