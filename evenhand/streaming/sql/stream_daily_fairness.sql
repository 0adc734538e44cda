-- uses: present_records
WITH served AS (
    SELECT DISTINCT score_id, model_id, make_timestamp(epoch_us(scored_at))::DATE AS score_day,
                    sex_male AS privileged, (p1 > 0.5)::INT AS prediction
    FROM score_log JOIN present_records USING (row_id)
    WHERE p1 BETWEEN 0 AND 1 AND NOT isnan(p1) AND sex_male IS NOT NULL
)
SELECT model_id, score_day,
       count(*) FILTER (privileged = 1) AS n_privileged,
       count(*) FILTER (privileged = 0) AS n_unprivileged,
       avg(prediction) FILTER (privileged = 1) AS rate_privileged,
       avg(prediction) FILTER (privileged = 0) AS rate_unprivileged,
       rate_unprivileged / nullif(rate_privileged, 0) AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM served
GROUP BY model_id, score_day
