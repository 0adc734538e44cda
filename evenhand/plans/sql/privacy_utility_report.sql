-- uses: audit_table
WITH paired AS (
    SELECT noised.model_id AS private_model_id, plain.model_id AS plain_model_id,
           a.holdout, a.label,
           unnest([true, false]) AS is_private, unnest([a.prediction, b.prediction]) AS prediction
    FROM model_registry AS noised
    JOIN model_registry AS plain USING (model_type, debiased_for)
    JOIN audit_table AS a ON a.model_id = noised.model_id
    JOIN audit_table AS b
        ON b.model_id = plain.model_id AND a.row_id = b.row_id AND a.holdout = b.holdout
    WHERE noised.trained_on = 'private' AND plain.trained_on = 'plain'
), measured AS (
    SELECT private_model_id, plain_model_id, holdout, is_private, count(*) AS n,
           avg((prediction = label)::INT) AS accuracy,
           coalesce(avg(label) FILTER (prediction = 1), 0) AS "precision",
           coalesce(avg(prediction) FILTER (label = 1), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM paired
    GROUP BY private_model_id, plain_model_id, holdout, is_private
)
SELECT private_model_id, plain_model_id, holdout, metric, n,
       max(value) FILTER (NOT is_private) AS plain_value,
       max(value) FILTER (is_private) AS private_value, private_value - plain_value AS difference
FROM measured UNPIVOT (value FOR metric IN (accuracy, "precision", recall, f1))
GROUP BY private_model_id, plain_model_id, holdout, metric, n
