-- uses: audit_table
WITH rates AS (
    SELECT model_id, sex_male, age_binary, count(*) AS n, sum(label)::BIGINT AS n_positive,
           avg((NOT wrong)::INT) AS accuracy,
           avg(prediction) FILTER (label = 1) AS true_positive_rate,
           avg(prediction) FILTER (label = 0) AS false_positive_rate
    FROM audit_table
    WHERE sex_male IS NOT NULL AND age_binary IS NOT NULL
    GROUP BY ALL
)
SELECT own.*, own.true_positive_rate - top.true_positive_rate AS tpr_gap,
       own.false_positive_rate - top.false_positive_rate AS fpr_gap
FROM rates AS own
LEFT JOIN rates AS top ON own.model_id = top.model_id AND top.sex_male = 1 AND top.age_binary = 1
