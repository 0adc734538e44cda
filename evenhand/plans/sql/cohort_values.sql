-- uses: confident_thresholds, record_cells
-- The six compared features of every correct row and every confident error.
WITH cohorts AS (
    SELECT audit_table.*, if(wrong, 'confident_error', 'correct') AS cohort
    FROM audit_table LEFT JOIN confident_thresholds USING (model_id)
    WHERE NOT wrong OR confidence >= threshold
), scaled AS (
    SELECT row_id, column_name AS feature,
           if(stddev_pop(number) OVER own = 0, 0 * number,
              (number - avg(number) OVER own) / stddev_pop(number) OVER own) AS value
    FROM record_cells
    WHERE column_name IN ('education_num', 'capital_gain', 'capital_loss', 'hours_per_week')
    WINDOW own AS (PARTITION BY column_name)
)
SELECT model_id, cohort, feature, value FROM cohorts JOIN scaled USING (row_id)
UNION ALL
SELECT model_id, cohort, unnest(['sex_Male', 'age_binary']), unnest([sex_male, age_binary])
FROM cohorts
