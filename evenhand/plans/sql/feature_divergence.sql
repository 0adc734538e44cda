-- uses: cohort_values
WITH means AS (
    SELECT model_id, feature, avg(value) FILTER (cohort = 'confident_error') AS error_mean,
           avg(value) FILTER (cohort = 'correct') AS correct_mean,
           abs(error_mean - correct_mean) AS divergence
    FROM cohort_values
    GROUP BY model_id, feature
)
SELECT model_id,
       row_number() OVER (PARTITION BY model_id ORDER BY round(divergence, 12) DESC, list_position(
           ['education_num', 'capital_gain', 'capital_loss', 'hours_per_week', 'sex_Male',
            'age_binary'], feature))::INT AS divergence_rank,
       feature, error_mean, correct_mean, divergence
FROM means
WHERE divergence IS NOT NULL
QUALIFY divergence_rank <= 5
