-- uses: audit_table
WITH classes AS (
    SELECT model_id, holdout, class::VARCHAR AS entry,
           coalesce(avg((label = class)::INT) FILTER (prediction = class), 0) AS "precision",
           coalesce(avg((prediction = class)::INT) FILTER (label = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           count(*) FILTER (label = class) AS support,
           avg((NOT wrong)::INT) AS accuracy
    FROM (SELECT *, unnest([0, 1]) AS class FROM audit_table)
    GROUP BY model_id, holdout, class
)
SELECT * FROM classes
UNION ALL
SELECT model_id, holdout, 'macro avg', avg("precision"), avg(recall), avg(f1),
       sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY model_id, holdout
UNION ALL
SELECT model_id, holdout, 'weighted avg', weighted_avg("precision", support),
       weighted_avg(recall, support), weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes
GROUP BY model_id, holdout
