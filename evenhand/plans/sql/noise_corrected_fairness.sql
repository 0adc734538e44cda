-- uses: upsert_current_scores
WITH counts AS (
    SELECT model_id, count(*) FILTER (sex = 'Male') AS n_male,
           count(*) FILTER (sex = 'Female') AS n_female,
           count(*) FILTER (sex = 'Male' AND p1 > 0.5) AS positive_male,
           count(*) FILTER (sex = 'Female' AND p1 > 0.5) AS positive_female
    FROM upsert_current_scores JOIN (SELECT DISTINCT * FROM private_reports) USING (row_id)
    WHERE sex IN ('Male', 'Female')
    GROUP BY model_id
)
SELECT *,
       (9 * positive_male - positive_female)
           / nullif(greatest(9 * n_male - n_female, 0), 0) AS rate_male,
       (9 * positive_female - positive_male)
           / nullif(greatest(9 * n_female - n_male, 0), 0) AS rate_female,
       if(rate_male > 0, rate_female / rate_male, NULL) AS disparate_impact,
       rate_female - rate_male AS parity_difference
FROM counts
