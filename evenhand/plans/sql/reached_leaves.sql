-- uses: feature_values
-- The leaf that each record reaches in each stored tree.
WITH RECURSIVE walk AS (
    SELECT model_id, row_id, tree_no, node_no
    FROM (SELECT DISTINCT model_id, row_id FROM feature_values) JOIN tree_nodes USING (model_id)
    WHERE node_no = 0
    UNION ALL
    SELECT model_id, row_id, tree_no, if(feature_value <= threshold, left_no, right_no)
    FROM walk
    JOIN tree_nodes USING (model_id, tree_no, node_no)
    JOIN feature_values USING (model_id, row_id, feature_no)
)
SELECT model_id, row_id, tree_no, leaf_value
FROM walk JOIN tree_nodes USING (model_id, tree_no, node_no)
WHERE feature_no = -1
