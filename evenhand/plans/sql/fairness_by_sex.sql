-- uses: audit_table
SELECT model_id, holdout,
       count(*) FILTER (privileged = 1) AS n_privileged,
       count(*) FILTER (privileged = 0) AS n_unprivileged,
       avg(prediction) FILTER (privileged = 1) AS rate_privileged,
       avg(prediction) FILTER (privileged = 0) AS rate_unprivileged,
       rate_unprivileged / nullif(rate_privileged, 0) AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM (SELECT *, sex_male AS privileged FROM audit_table)
WHERE privileged IS NOT NULL
GROUP BY model_id, holdout
