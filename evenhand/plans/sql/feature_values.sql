-- uses: record_cells
-- The value of every stored feature for every record.
SELECT model_id, row_id, feature_no, feature, source_column,
       coalesce(CASE kind WHEN 'scaled' THEN (number - center) / spread
                          WHEN 'above' THEN (number > center)::INT
                          ELSE (text = category)::INT END, 0) AS feature_value
FROM record_cells JOIN model_features ON column_name = source_column
