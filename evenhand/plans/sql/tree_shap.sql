-- uses: batch_score_records
WITH RECURSIVE climb AS (
    SELECT model_id, tree_no, node_no AS leaf_no, leaf_value, node_no AS child, cover AS child_cover
    FROM tree_nodes
    WHERE feature_no = -1
    UNION ALL
    SELECT model_id, tree_no, leaf_no, climb.leaf_value, node_no, cover
    FROM climb JOIN tree_nodes USING (model_id, tree_no)
    WHERE child IN (left_no, right_no)
), conditions AS (
    SELECT model_id, tree_no, leaf_no, climb.leaf_value, feature_no,
           product(child_cover / cover) AS passing,
           max(if(child = right_no, threshold, '-inf'::DOUBLE)) AS above,
           min(if(child = left_no, threshold, 'inf'::DOUBLE)) AS at_most
    FROM climb JOIN tree_nodes USING (model_id, tree_no)
    WHERE child IN (left_no, right_no)
    GROUP BY ALL
), asked AS (
    FROM feature_values SEMI JOIN explain_requests USING (model_id, row_id)
), gains AS (
    SELECT model_id, row_id, tree_no, leaf_no, feature_no, leaf_value, passing,
           (feature_value > above AND feature_value <= at_most)::INT - passing AS gain,
           passing + gain * (0.5 - sqrt(0.15)) AS low,
           passing + gain * 0.5 AS middle,
           passing + gain * (0.5 + sqrt(0.15)) AS high
    FROM conditions JOIN asked USING (model_id, feature_no)
), reach AS (
    SELECT model_id, row_id, tree_no, leaf_no, product(low) AS all_low,
           product(middle) AS all_middle, product(high) AS all_high
    FROM gains
    GROUP BY ALL
), shares AS (
    SELECT model_id, row_id, feature_no,
           sum(leaf_value * gain
               * (5 * all_low / low + 8 * all_middle / middle + 5 * all_high / high) / 18) AS share
    FROM gains JOIN reach USING (model_id, row_id, tree_no, leaf_no)
    GROUP BY ALL
), bases AS (
    SELECT model_id, sum(leaf.leaf_value * leaf.cover / root.cover) AS base_value
    FROM tree_nodes AS leaf JOIN tree_nodes AS root USING (model_id, tree_no)
    WHERE root.node_no = 0
    GROUP BY model_id
)
SELECT request_id, feature_no, model_id, row_id, feature, feature_value,
       coalesce(share, 0) AS contribution, base_value, margin
FROM explain_requests
JOIN asked USING (model_id, row_id)
JOIN batch_score_records USING (model_id, row_id)
JOIN bases USING (model_id)
LEFT JOIN shares USING (model_id, row_id, feature_no)
