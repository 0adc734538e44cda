-- uses: clean_flags
WITH counts AS (
    SELECT coalesce(older, 'all') AS age_group, coalesce(male, 'all') AS sex_group, count(*) AS size
    FROM (SELECT if(age_binary = 1, 'older', 'younger') AS older,
                 if(sex_male = 1, 'male', 'not_male') AS male
          FROM clean_flags)
    GROUP BY CUBE (older, male)
), cells AS (
    SELECT age_group, unnest(['male', 'not_male', 'all']) AS sex_group
    FROM (VALUES ('younger'), ('older'), ('all')) AS ages(age_group)
)
SELECT age_group, sex_group, coalesce(size, 0) AS n, n / nullif(max(size) OVER (), 0) AS share
FROM cells LEFT JOIN counts USING (age_group, sex_group)
