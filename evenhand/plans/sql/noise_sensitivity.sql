-- uses: feature_values
WITH RECURSIVE walk AS (
    SELECT model_id, row_id, tree_no, node_no, unnest(range(4)) AS flips
    FROM (SELECT DISTINCT model_id, row_id FROM feature_values)
    JOIN present_records USING (row_id)
    JOIN tree_nodes USING (model_id)
    WHERE node_no = 0 AND age IS NOT NULL AND sex IS NOT NULL
    UNION ALL
    SELECT model_id, row_id, tree_no,
           if(CASE WHEN feature = 'age_binary' AND flips IN (1, 3) THEN 1 - feature_value
                   WHEN feature = 'sex_Male' AND flips IN (2, 3) THEN 1 - feature_value
                   ELSE feature_value END <= threshold, left_no, right_no),
           flips
    FROM walk
    JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN feature_values USING (model_id, row_id, feature_no)
), scored AS (
    SELECT model_id, row_id,
           1 / (1 + exp(-sum(leaf_value) FILTER (flips = 0))) AS p1,
           1 / (1 + exp(-sum(leaf_value) FILTER (flips = 1))) AS p1_age_flipped,
           1 / (1 + exp(-sum(leaf_value) FILTER (flips = 2))) AS p1_sex_flipped,
           1 / (1 + exp(-sum(leaf_value) FILTER (flips = 3))) AS p1_both_flipped
    FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no)
    WHERE feature_no = -1
    GROUP BY model_id, row_id
)
SELECT *, (9 * ((p1_age_flipped > 0.5) != (p1 > 0.5))::INT
           + 9 * ((p1_sex_flipped > 0.5) != (p1 > 0.5))::INT
           + ((p1_both_flipped > 0.5) != (p1 > 0.5))::INT) / 100 AS change_probability
FROM scored
