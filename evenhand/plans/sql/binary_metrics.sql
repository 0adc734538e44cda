-- uses: audit_table
SELECT model_id, holdout, count(*) AS n,
       avg((prediction = label)::INT) AS accuracy,
       coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
       coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
       coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
FROM audit_table
GROUP BY model_id, holdout
