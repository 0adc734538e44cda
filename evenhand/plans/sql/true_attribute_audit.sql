-- uses: audit_table, answer_pairs
SELECT model_id, attributes,
       count(*) FILTER (privileged = 1) AS n_privileged,
       count(*) FILTER (privileged = 0) AS n_unprivileged,
       avg(prediction) FILTER (privileged = 1) AS rate_privileged,
       avg(prediction) FILTER (privileged = 0) AS rate_unprivileged,
       rate_unprivileged / nullif(rate_privileged, 0) AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM (
    SELECT model_id, prediction, unnest(['noised', 'true']) AS attributes,
           unnest([sent_sex = 'Male' AND sent_band = 'Aged',
                   true_sex = 'Male' AND true_band = 'Aged'])::INT AS privileged
    FROM audit_table JOIN (FROM answer_pairs WHERE COLUMNS(*) IS NOT NULL) USING (row_id)
)
GROUP BY model_id, attributes
