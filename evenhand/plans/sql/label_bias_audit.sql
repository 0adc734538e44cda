-- uses: clean_flags
SELECT protected,
       count(*) FILTER (privileged = 1) AS n_privileged,
       count(*) FILTER (privileged = 0) AS n_unprivileged,
       avg(prediction) FILTER (privileged = 1) AS rate_privileged,
       avg(prediction) FILTER (privileged = 0) AS rate_unprivileged,
       rate_unprivileged / nullif(rate_privileged, 0) AS disparate_impact,
       rate_unprivileged - rate_privileged AS parity_difference
FROM (
    SELECT income_class AS prediction, unnest(['sex', 'age', 'sex_age']) AS protected,
           unnest([sex_male, age_binary, sex_male * age_binary]) AS privileged
    FROM clean_flags
)
GROUP BY protected
