-- uses: audit_table
WITH bins AS (
    SELECT model_id, sex_male, least(1 + floor(20 * p1), 20)::INT AS bin_no, count(*) AS n,
           avg(p1) AS mean_p1, avg(label) AS positive_share
    FROM audit_table WHERE sex_male IS NOT NULL GROUP BY ALL
), errors AS (
    SELECT model_id, sex_male, sum(n * abs(mean_p1 - positive_share)) / sum(n) AS calibration_error
    FROM bins GROUP BY ALL
), squares AS (
    SELECT model_id, sex_male, avg((p1 - label) ** 2) AS brier_score FROM audit_table GROUP BY ALL
)
SELECT * FROM bins JOIN errors USING (model_id, sex_male) JOIN squares USING (model_id, sex_male)
