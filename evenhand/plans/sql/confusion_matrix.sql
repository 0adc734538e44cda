-- uses: audit_table
WITH cells AS (
    SELECT DISTINCT model_id, holdout, unnest([0, 0, 1, 1]) AS label,
                    unnest([0, 1, 0, 1]) AS prediction
    FROM audit_table
)
SELECT model_id, holdout, label, prediction, count(row_id) AS n
FROM cells LEFT JOIN audit_table USING (model_id, holdout, label, prediction)
GROUP BY ALL
