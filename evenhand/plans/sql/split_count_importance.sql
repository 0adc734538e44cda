SELECT model_id, feature_no, feature, count(node_no) AS n_splits,
       row_number() OVER (PARTITION BY model_id ORDER BY n_splits DESC, feature_no)::INT
           AS importance_rank
FROM model_features LEFT JOIN tree_nodes USING (model_id, feature_no)
GROUP BY model_id, feature_no, feature
