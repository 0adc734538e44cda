-- uses: audit_table
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY model_id, holdout ORDER BY p1)
              + (count(*) OVER (PARTITION BY model_id, holdout, p1) - 1) / 2 AS mid_rank
    FROM audit_table
)
SELECT model_id, holdout, count(*) FILTER (label = 1) AS n_positive,
       count(*) FILTER (label = 0) AS n_negative,
       (avg(mid_rank) FILTER (label = 1) - (n_positive + 1) / 2) / nullif(n_negative, 0) AS auc
FROM ranked
GROUP BY model_id, holdout
