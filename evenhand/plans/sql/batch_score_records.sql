-- uses: reached_leaves
SELECT model_id, row_id, sum(leaf_value) AS margin, 1 / (1 + exp(-margin)) AS p1,
       (p1 > 0.5)::INT AS prediction, greatest(p1, 1 - p1) AS confidence
FROM reached_leaves
GROUP BY model_id, row_id
